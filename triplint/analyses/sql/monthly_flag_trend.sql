WITH months AS (
    SELECT month, month_start, count(*) AS n, count(*) FILTER (flag_any) AS f FROM monthly_trips GROUP BY ALL
)
SELECT
    month, n AS "rows", f AS flagged, 100 * f / n AS flagged_pct,
    100 * f / n - (SELECT 100 * f / n FROM months WHERE month_start = m.month_start - INTERVAL 1 MONTH) AS month_change,
    100 * f / n - (SELECT 100 * f / n FROM months WHERE month_start = m.month_start - INTERVAL 1 YEAR) AS year_change,
    (SELECT 100 * sum(f) / sum(n) FROM months WHERE date_diff('month', month_start, m.month_start) BETWEEN 0 AND 11)
        AS trailing_pct
FROM months m
