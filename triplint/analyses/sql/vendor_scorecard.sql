SELECT
    file, VendorID, "rows", flag_negative_money, flag_null_pattern, flag_invalid_vendor_id,
    flag_invalid_passenger_count, flag_invalid_ratecode_id, flag_invalid_location_id, flag_equal_time,
    flag_reverse_time, flag_any,
    100 * flag_any / "rows" AS flagged_pct,
    100 * "rows" / sum("rows") OVER (PARTITION BY file) AS share_of_file_pct,
    rank() OVER (PARTITION BY file ORDER BY flag_any / "rows" DESC)::INTEGER AS worst_rank
FROM (SELECT file, VendorID, count(*) AS "rows", count_if(COLUMNS('^flag_'))::BIGINT FROM flagged_trips GROUP BY ALL)
