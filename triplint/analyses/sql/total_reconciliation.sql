WITH gaps AS (
    SELECT year, VendorID, CASE
        WHEN fare_amount IS NULL OR total_amount IS NULL THEN NULL
        WHEN len([x FOR x IN items || [total_amount] IF isnan(x) OR abs(x) >= 1e9]) > 0 THEN NULL
        ELSE (round(100 * total_amount) - list_sum([round(100 * x) FOR x IN items]))::BIGINT
    END AS gap
    FROM (SELECT *, [fare_amount, extra, tip_amount, tolls_amount, airport_fee, cbd_congestion_fee] AS items FROM trips)
)
SELECT
    year, VendorID,
    CASE WHEN abs(gap) <= 1 THEN 'balanced' WHEN gap > 0 THEN 'over' WHEN gap < 0 THEN 'under' ELSE 'unknown' END
        AS status,
    count(*) AS "rows", sum(gap)::BIGINT AS gap_cents
FROM gaps
GROUP BY ALL
