WITH in_force AS (
    SELECT * FROM flagged_versions QUALIFY issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY file)
)
SELECT
    file, year, "rows", flag_negative_money, flag_null_pattern, flag_invalid_vendor_id, flag_invalid_passenger_count,
    flag_invalid_ratecode_id, flag_invalid_location_id, flag_equal_time, flag_reverse_time, flag_invalid_pu_location_id,
    flag_invalid_do_location_id, flag_dst_fallback, flag_reverse_time_non_dst, flag_any, issued_at
FROM (SELECT file, year, issued_at, count(*) AS "rows", count_if(COLUMNS('^flag_'))::BIGINT FROM in_force GROUP BY ALL)
