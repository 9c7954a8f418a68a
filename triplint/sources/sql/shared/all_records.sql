-- The trips and the records that were sent later, aligned.
SELECT * FROM trips
UNION ALL BY NAME
SELECT
    file_name AS file,
    TRY_CAST(regexp_extract(file_name, '([0-9]{4})-[0-9]{2}\.parquet$', 1) AS INTEGER) AS year,
    * EXCLUDE (file_name)
FROM trips_resent
