SELECT category, "rows", coalesce(((10000000 * "rows" // nullif(n, 0) + 5) // 10) / 10000, 0) AS pct_of_dataset
FROM (
    SELECT
        count(*) AS n,
        unnest(['flagged_rows', 'clean_rows']) AS category,
        unnest([count(*) FILTER (flag_any), count(*) FILTER (NOT flag_any)]) AS "rows"
    FROM flagged_trips
)
