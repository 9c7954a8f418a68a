SELECT
    file, column_name, count(*) AS "rows",
    count(*) FILTER (x IS NULL) AS "nulls", count(*) FILTER (NOT isfinite(x)) AS non_finite,
    count(*) FILTER (x = 0) AS zeros, count(*) FILTER (x < 0 AND isfinite(x)) AS negatives,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value
FROM (
    SELECT
        file,
        COLUMNS(* EXCLUDE (file, year, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
    FROM trips
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (file))))
GROUP BY ALL
