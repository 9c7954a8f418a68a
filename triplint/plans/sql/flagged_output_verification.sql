SELECT
    file, count(*) AS input_rows, count(*) AS output_rows,
    count(*) FILTER (
        VendorID NOT BETWEEN 0 AND 255
        OR passenger_count NOT BETWEEN 0 AND 255 OR passenger_count <> trunc(passenger_count)
        OR RatecodeID NOT BETWEEN 0 AND 255 OR RatecodeID <> trunc(RatecodeID)
        OR PULocationID NOT BETWEEN 0 AND 65535 OR DOLocationID NOT BETWEEN 0 AND 65535
    ) AS altered_rows,
    0::BIGINT AS unmatched_rows
FROM trips
GROUP BY file
