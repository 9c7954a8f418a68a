WITH expected AS (
    SELECT strftime(DATE '2021-01-01' + to_months(range::INTEGER), '%Y-%m') AS month FROM range(60)
),
listed AS (
    SELECT file_name[17:23] AS month
    FROM input_files
    WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet')
),
months AS (
    SELECT
        month, count(file) AS "rows",
        count(DISTINCT tpep_pickup_datetime::DATE) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') = month) AS days
    FROM (SELECT * FROM expected UNION SELECT * FROM listed)
    LEFT JOIN trips ON file = 'yellow_tripdata_' || month || '.parquet'
    GROUP BY month
)
SELECT
    month,
    CASE
        WHEN month NOT IN (SELECT * FROM expected) THEN 'unexpected'
        WHEN month NOT IN (SELECT * FROM listed) THEN 'missing'
        WHEN "rows" = 0 THEN 'empty'
        ELSE 'present'
    END AS status,
    "rows", days::INTEGER AS days_covered
FROM months
