WITH bad_days AS (
    SELECT VendorID, tpep_pickup_datetime::DATE AS day, count(*) AS n, count(*) FILTER (flag_null_pattern) AS hits
    FROM flagged_trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY VendorID, day
    HAVING hits / n > 0.5
),
starts AS (
    SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY VendorID ORDER BY day) AS is_start FROM bad_days
)
SELECT
    VendorID, first_day, max(day) AS last_day, count(*)::INTEGER AS days,
    sum(n)::BIGINT AS "rows", sum(hits)::BIGINT AS null_pattern_rows
FROM (SELECT *, max(if(is_start, day, NULL)) OVER (PARTITION BY VendorID ORDER BY day) AS first_day FROM starts)
GROUP BY VendorID, first_day
