WITH faults AS (
    SELECT
        folder, file_name, [entry.name FOR entry IN footer] AS names,
        NOT regexp_matches(file_name, '[0-9]{4}-[0-9]{2}\.parquet$') AS misnamed,
        footer IS NULL OR size_bytes = 0 AS broken,
        NOT list_has_all(names, [
            'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'RatecodeID',
            'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'fare_amount', 'total_amount'
        ]) AS lacking,
        list_has_all(names, ['airport_fee', 'Airport_fee']) AS two_fees
    FROM file_footers
    WHERE file_name GLOB 'yellow_tripdata_*.parquet'
)
SELECT *, files > 0 AND first_bad_file IS NULL AS ready
FROM (
    SELECT
        folder, count(file_name) AS files,
        count(*) FILTER (misnamed) AS bad_names, count(*) FILTER (broken) AS unreadable,
        count(*) FILTER (lacking) AS lacking_required, count(*) FILTER (two_fees) AS both_fee_spellings,
        min(file_name) FILTER (misnamed OR broken OR lacking OR two_fees) AS first_bad_file
    FROM (SELECT DISTINCT folder FROM file_footers)
    LEFT JOIN faults USING (folder)
    GROUP BY folder
)
