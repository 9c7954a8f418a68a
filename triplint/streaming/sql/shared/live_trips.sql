-- The current layout alone, aligned.
SELECT
    file_name AS file,
    TRY_CAST(regexp_extract(file_name, '([0-9]{4})-[0-9]{2}\.parquet$', 1) AS INTEGER) AS year,
    * EXCLUDE (file_name)
    REPLACE (
        VendorID::BIGINT AS VendorID, RatecodeID::DOUBLE AS RatecodeID,
        PULocationID::BIGINT AS PULocationID, DOLocationID::BIGINT AS DOLocationID
    )
    RENAME (Airport_fee AS airport_fee)
FROM trips_v3
