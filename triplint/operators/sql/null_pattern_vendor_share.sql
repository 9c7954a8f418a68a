SELECT
    *,
    ((100000 * null_pattern_rows // nullif(sum(null_pattern_rows) OVER (), 0) + 5) // 10) / 100
        AS pct_of_all_null_pattern
FROM (SELECT VendorID, count(*) FILTER (flag_null_pattern) AS null_pattern_rows FROM flagged_trips GROUP BY VendorID)
