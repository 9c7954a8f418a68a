SELECT
    year, Borough AS borough, count(*) AS "rows", count(*) FILTER (NOT flag_any) AS clean_rows,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS takings_all,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND NOT flag_any), 0) AS takings_clean,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare_all,
    avg(fare_amount) FILTER (isfinite(fare_amount) AND NOT flag_any) AS mean_fare_clean
FROM flagged_trips
LEFT JOIN zone_lookup ON PULocationID = LocationID
GROUP BY ALL
