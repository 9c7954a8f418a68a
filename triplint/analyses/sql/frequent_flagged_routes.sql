SELECT PULocationID, DOLocationID, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS flagged_total
FROM flagged_trips
WHERE flag_any AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
QUALIFY 1000 * estimated_rows >= 2 * flagged_total
