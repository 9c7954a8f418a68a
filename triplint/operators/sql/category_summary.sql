SELECT
    entry[1] AS category,
    entry[2] AS "rows",
    coalesce(((10000000 * entry[2] // nullif(n, 0) + 5) // 10) / 10000, 0) AS pct_of_dataset,
    'keep + flag as ' || entry[3] AS recommended_handling
FROM (
    SELECT count(*) AS n, unnest([
        ('null_pattern', count(*) FILTER (flag_null_pattern), 'structured missingness'),
        ('invalid_vendor_id', count(*) FILTER (flag_invalid_vendor_id), 'invalid provider code'),
        ('invalid_passenger_count', count(*) FILTER (flag_invalid_passenger_count), 'invalid passenger count'),
        ('invalid_ratecode_id', count(*) FILTER (flag_invalid_ratecode_id), 'invalid rate code'),
        ('invalid_location_id', count(*) FILTER (flag_invalid_location_id), 'invalid taxi zone reference'),
        ('negative_money', count(*) FILTER (flag_negative_money), 'vendor-specific monetary pattern'),
        ('equal_time', count(*) FILTER (flag_equal_time), 'structured timestamp anomaly'),
        ('reverse_time_dst_like', count(*) FILTER (flag_dst_fallback), 'DST-like time ambiguity'),
        ('reverse_time_non_dst', count(*) FILTER (flag_reverse_time_non_dst), 'structured non-DST time anomaly')
    ]) AS entry
    FROM flagged_trips
)
