SELECT
    file_name AS file,
    TRY_CAST(regexp_extract(file_name, '([0-9]{4})-[0-9]{2}\.parquet$', 1) AS INTEGER) AS year,
    VendorID::BIGINT AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID::DOUBLE AS RatecodeID, store_and_fwd_flag,
    PULocationID::BIGINT AS PULocationID, DOLocationID::BIGINT AS DOLocationID, payment_type,
    fare_amount, extra, tip_amount, tolls_amount, total_amount, airport_fee, cbd_congestion_fee
FROM (
    SELECT * FROM trips_v1
    UNION ALL BY NAME SELECT * FROM trips_v2
    UNION ALL BY NAME SELECT * FROM trips_v3
)
