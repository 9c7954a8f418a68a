WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS day, rule, count(*) AS "rows", count(*) FILTER (broken) AS rule_rows
    FROM rule_checks
    GROUP BY ALL
)
SELECT *, (rule_rows - "rows" * baseline) / sqrt("rows" * baseline * (1 - baseline)) AS score
FROM (
    SELECT d.*, sum(e.rule_rows) / sum(e."rows") AS baseline
    FROM days d
    JOIN days e ON d.rule = e.rule AND e.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL
)
WHERE baseline NOT IN (0, 1) AND score > 3.29
