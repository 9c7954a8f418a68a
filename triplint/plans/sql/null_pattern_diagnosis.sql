SELECT *, ((100000 * null_pattern_rows // "rows" + 5) // 10) / 100 AS null_pct_within_vendor
FROM (
    SELECT year, VendorID, count(*) AS "rows", count(*) FILTER (flag_null_pattern) AS null_pattern_rows
    FROM flagged_trips
    GROUP BY ALL
)
