SELECT
    *,
    coalesce(fare_amount < 0, false) OR coalesce(total_amount < 0, false) AS flag_negative_money,
    RatecodeID IS NULL AND passenger_count IS NULL AND store_and_fwd_flag IS NULL AS flag_null_pattern,
    coalesce(VendorID NOT IN (1, 2, 6, 7), true) AS flag_invalid_vendor_id,
    coalesce(passenger_count NOT IN (1, 2, 3, 4, 5, 6), true) AS flag_invalid_passenger_count,
    coalesce(RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99), true) AS flag_invalid_ratecode_id,
    coalesce(PULocationID NOT BETWEEN 1 AND 265, true) AS flag_invalid_pu_location_id,
    coalesce(DOLocationID NOT BETWEEN 1 AND 265, true) AS flag_invalid_do_location_id,
    coalesce(tpep_pickup_datetime = tpep_dropoff_datetime, false) AS flag_equal_time,
    coalesce(tpep_pickup_datetime > tpep_dropoff_datetime, false) AS flag_reverse_time,
    coalesce(
        flag_reverse_time
        AND date_trunc('hour', tpep_pickup_datetime) = date_trunc('hour', tpep_dropoff_datetime)
        AND date_trunc('hour', tpep_pickup_datetime) = CASE year
            WHEN 2021 THEN TIMESTAMP '2021-11-07 01:00:00'
            WHEN 2022 THEN TIMESTAMP '2022-11-06 01:00:00'
            WHEN 2023 THEN TIMESTAMP '2023-11-05 01:00:00'
            WHEN 2024 THEN TIMESTAMP '2024-11-03 01:00:00'
            WHEN 2025 THEN TIMESTAMP '2025-11-02 01:00:00'
        END,
        false
    ) AS flag_dst_fallback,
    flag_reverse_time AND NOT flag_dst_fallback AS flag_reverse_time_non_dst,
    flag_invalid_pu_location_id OR flag_invalid_do_location_id AS flag_invalid_location_id,
    flag_negative_money OR flag_null_pattern OR flag_invalid_vendor_id OR flag_invalid_passenger_count
        OR flag_invalid_ratecode_id OR flag_invalid_location_id OR flag_equal_time OR flag_reverse_time AS flag_any
FROM trips
