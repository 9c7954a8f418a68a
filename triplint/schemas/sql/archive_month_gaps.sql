WITH months AS (
    SELECT DISTINCT folder, (left(right(file_name, 15), 7) || '-01')::DATE AS month
    FROM file_footers
    WHERE footer IS NOT NULL AND size_bytes > 0 AND starts_with(file_name, 'yellow_tripdata_')
        AND regexp_matches(file_name, '[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
)
SELECT
    folder,
    strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
    strftime(later - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
    (date_diff('month', month, later) - 1)::INTEGER AS months
FROM (SELECT *, lead(month) OVER (PARTITION BY folder ORDER BY month) AS later FROM months)
WHERE date_diff('month', month, later) > 1
