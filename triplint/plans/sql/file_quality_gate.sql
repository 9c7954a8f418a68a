WITH files AS (
    SELECT file, arrived_at, "rows", [
        flag_negative_money, flag_null_pattern, flag_invalid_vendor_id, flag_invalid_passenger_count,
        flag_invalid_ratecode_id, flag_invalid_location_id, flag_equal_time, flag_reverse_time
    ] AS broken
    FROM per_file JOIN input_files ON file = file_name
    WHERE regexp_full_match(file, 'yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet')
), baselines AS (
    SELECT own.file, earlier."rows", earlier.broken
    FROM files AS own
    JOIN files AS earlier ON earlier.file < own.file AND earlier.arrived_at <= own.arrived_at AND earlier."rows" > 0
    QUALIFY row_number() OVER (PARTITION BY own.file ORDER BY earlier.file DESC) <= 3
), volumes AS (
    SELECT file, arrived_at, files."rows", count(baselines."rows")::INTEGER AS baseline_files,
        avg(baselines."rows") AS expected_rows
    FROM files LEFT JOIN baselines USING (file)
    GROUP BY file, arrived_at, files."rows"
), rates AS (
    SELECT file, rule, files."rows"::HUGEINT AS n, files.broken[rule] AS found,
        sum(baselines."rows") AS usual_rows, sum(baselines.broken[rule]) AS usual
    FROM files JOIN baselines USING (file), generate_series(1, 8) AS rules(rule)
    GROUP BY ALL
), findings AS (
    SELECT file, 0 AS rule, IF("rows" = 0, 'empty', 'volume') AS reason
    FROM volumes
    WHERE "rows" = 0 OR abs("rows" - expected_rows) > expected_rows / 2 + 1e-9
    UNION ALL
    -- In whole numbers: the inequality is multiplied by 50 * usual_rows and then squared.
    SELECT file, rule, [
        'negative_money', 'null_pattern', 'invalid_vendor_id', 'invalid_passenger_count', 'invalid_ratecode_id',
        'invalid_location_id', 'equal_time', 'reverse_time'
    ][rule]
    FROM (SELECT *, (50 * found - n) * usual_rows - 50 * n * usual AS excess FROM rates)
    WHERE excess > 0 AND excess * excess > 22500 * n * usual * usual_rows
)
SELECT volumes.*, coalesce(found, []) AS reasons, IF(found IS NULL, 'accept', 'hold') AS verdict
FROM volumes LEFT JOIN (SELECT file, list(reason ORDER BY rule) AS found FROM findings GROUP BY file) USING (file)
