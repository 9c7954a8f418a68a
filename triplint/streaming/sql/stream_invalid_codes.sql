SELECT
    column_name, raw_value, count(*) AS "rows", min(file) AS first_file,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM live_invalid_codes
GROUP BY ALL
