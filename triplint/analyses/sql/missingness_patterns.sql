SELECT year, pattern, count(*) AS "rows", 100 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS pct_of_year
FROM (
    SELECT year, coalesce(nullif(concat_ws(
        '+',
        if(VendorID IS NULL, 'VendorID', NULL),
        if(tpep_pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
        if(tpep_dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
        if(passenger_count IS NULL, 'passenger_count', NULL),
        if(RatecodeID IS NULL, 'RatecodeID', NULL),
        if(store_and_fwd_flag IS NULL, 'store_and_fwd_flag', NULL),
        if(PULocationID IS NULL, 'PULocationID', NULL),
        if(DOLocationID IS NULL, 'DOLocationID', NULL),
        if(fare_amount IS NULL, 'fare_amount', NULL),
        if(total_amount IS NULL, 'total_amount', NULL)
    ), ''), 'complete') AS pattern
    FROM trips
)
GROUP BY year, pattern
