SELECT
    if(rules = '', 'clean', rules) AS combination, if(rules = '', 0, len(string_split(rules, '+')))::INTEGER AS n_rules,
    count(*) AS "rows", 100 * count(*) / sum(count(*)) OVER () AS pct_of_dataset,
    min(file) AS first_file, max(file) AS last_file
FROM (
    SELECT file, concat_ws(
        '+',
        if(flag_negative_money, 'negative_money', NULL),
        if(flag_null_pattern, 'null_pattern', NULL),
        if(flag_invalid_vendor_id, 'invalid_vendor_id', NULL),
        if(flag_invalid_passenger_count, 'invalid_passenger_count', NULL),
        if(flag_invalid_ratecode_id, 'invalid_ratecode_id', NULL),
        if(flag_invalid_location_id, 'invalid_location_id', NULL),
        if(flag_equal_time, 'equal_time', NULL),
        if(flag_reverse_time, 'reverse_time', NULL)
    ) AS rules
    FROM flagged_trips
)
GROUP BY rules
