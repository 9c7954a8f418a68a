SELECT file, year, VendorID, count(*) AS "rows", count(*) FILTER (flag_null_pattern) AS null_pattern_rows
FROM flagged_trips
GROUP BY ALL
