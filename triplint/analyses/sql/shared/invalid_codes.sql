-- One row per trip and invalid code.
SELECT * EXCLUDE (invalid) REPLACE (if(raw_value = 0, 0, raw_value) AS raw_value)
FROM (
    SELECT
        file, year, tpep_pickup_datetime,
        unnest(['VendorID', 'passenger_count', 'RatecodeID', 'PULocationID', 'DOLocationID']) AS column_name,
        unnest([VendorID, passenger_count, RatecodeID, PULocationID, DOLocationID]) AS raw_value,
        unnest([
            flag_invalid_vendor_id, flag_invalid_passenger_count, flag_invalid_ratecode_id,
            flag_invalid_pu_location_id, flag_invalid_do_location_id
        ]) AS invalid
    FROM flagged_trips
)
WHERE invalid
