SELECT
    tpep_pickup_datetime::DATE AS day,
    sum(copies)::BIGINT AS "rows", count(*) AS originals, sum(copies - 1)::BIGINT AS repeats
FROM (SELECT * EXCLUDE (file, year), count(*) AS copies FROM live_trips GROUP BY ALL)
GROUP BY day
