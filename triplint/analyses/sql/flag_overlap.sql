WITH rules (place, rule) AS (
    VALUES (1, 'negative_money'), (2, 'null_pattern'), (3, 'invalid_vendor_id'), (4, 'invalid_passenger_count'),
        (5, 'invalid_ratecode_id'), (6, 'invalid_location_id'), (7, 'equal_time'), (8, 'reverse_time')
),
verdicts AS (
    SELECT [
        flag_negative_money, flag_null_pattern, flag_invalid_vendor_id, flag_invalid_passenger_count,
        flag_invalid_ratecode_id, flag_invalid_location_id, flag_equal_time, flag_reverse_time
    ] AS broken
    FROM flagged_trips
),
pairs AS (
    SELECT
        a.rule AS rule_a, b.rule AS rule_b,
        (SELECT count(*) FROM verdicts WHERE broken[a.place]) AS rows_a,
        (SELECT count(*) FROM verdicts WHERE broken[b.place]) AS rows_b,
        (SELECT count(*) FROM verdicts WHERE broken[a.place] AND broken[b.place]) AS rows_both
    FROM rules a
    JOIN rules b ON a.place < b.place
)
SELECT
    *,
    rows_both / nullif(rows_a + rows_b - rows_both, 0) AS jaccard,
    rows_both * (SELECT count(*) FROM verdicts) / nullif(rows_a * rows_b, 0) AS lift
FROM pairs
