SELECT
    file,
    TRY_CAST(regexp_extract(file, '([0-9]{4})-[0-9]{2}\.parquet$', 1) AS INTEGER) AS year,
    count(flag_any) AS "rows",
    count(*) FILTER (flag_negative_money) AS flag_negative_money,
    count(*) FILTER (flag_null_pattern) AS flag_null_pattern,
    count(*) FILTER (flag_invalid_vendor_id) AS flag_invalid_vendor_id,
    count(*) FILTER (flag_invalid_passenger_count) AS flag_invalid_passenger_count,
    count(*) FILTER (flag_invalid_ratecode_id) AS flag_invalid_ratecode_id,
    count(*) FILTER (flag_invalid_location_id) AS flag_invalid_location_id,
    count(*) FILTER (flag_equal_time) AS flag_equal_time,
    count(*) FILTER (flag_reverse_time) AS flag_reverse_time,
    count(*) FILTER (flag_invalid_pu_location_id) AS flag_invalid_pu_location_id,
    count(*) FILTER (flag_invalid_do_location_id) AS flag_invalid_do_location_id,
    count(*) FILTER (flag_dst_fallback) AS flag_dst_fallback,
    count(*) FILTER (flag_reverse_time_non_dst) AS flag_reverse_time_non_dst,
    count(*) FILTER (flag_any) AS flag_any
FROM flagged_trips
FULL JOIN (
    SELECT file_name AS file FROM input_files WHERE regexp_full_match(file_name, 'yellow_tripdata_[^/]*\.parquet')
) USING (file)
GROUP BY file
