WITH counts AS (
    SELECT
        month, month_start, count(*) AS n,
        CASE
            WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 22
            WHEN fare_amount < 0 THEN 21
            WHEN fare_amount >= 100 THEN 20
            ELSE floor(fare_amount)::INTEGER // 5
        END AS bin
    FROM monthly_trips
    GROUP BY ALL
),
shares AS (
    SELECT month, month_start, bin, "rows", (coalesce(n, 0) + 0.5e0) / ("rows" + 11.5e0) AS share
    FROM (
        SELECT month, month_start, sum(n)::BIGINT AS "rows", unnest(range(23)) AS bin
        FROM counts
        GROUP BY month, month_start
    )
    LEFT JOIN counts USING (month, month_start, bin)
)
SELECT p.month, p."rows", sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p
LEFT JOIN shares q ON q.bin = p.bin AND q.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY ALL
