WITH routes AS (
    SELECT
        year, PULocationID, DOLocationID, count(*) AS "rows",
        list_sort(list(round(100 * fare_amount)::BIGINT)) AS fares
    FROM flagged_trips
    WHERE NOT flag_any AND isfinite(fare_amount) AND fare_amount < 1e9
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    * EXCLUDE (fares),
    len([x FOR x IN fares IF x < q1_cents - 3 * (q3_cents - q1_cents)]) AS low_outliers,
    len([x FOR x IN fares IF x > q3_cents + 3 * (q3_cents - q1_cents)]) AS high_outliers
FROM (
    SELECT
        *,
        fares[ceil("rows" * 0.25)::BIGINT] AS q1_cents,
        fares[ceil("rows" * 0.5)::BIGINT] AS median_cents,
        fares[ceil("rows" * 0.75)::BIGINT] AS q3_cents
    FROM routes
)
