-- One row per trip and main rule.
SELECT
    * EXCLUDE (verdicts),
    list_sum(verdicts::INTEGER[]) AS rules_broken,
    unnest([
        'negative_money', 'null_pattern', 'invalid_vendor_id', 'invalid_passenger_count',
        'invalid_ratecode_id', 'invalid_location_id', 'equal_time', 'reverse_time'
    ]) AS rule,
    unnest(verdicts) AS broken
FROM (
    SELECT *, [
        flag_negative_money, flag_null_pattern, flag_invalid_vendor_id, flag_invalid_passenger_count,
        flag_invalid_ratecode_id, flag_invalid_location_id, flag_equal_time, flag_reverse_time
    ] AS verdicts
    FROM flagged_trips
)
