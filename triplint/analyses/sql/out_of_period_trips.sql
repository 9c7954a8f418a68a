SELECT
    file, month_offset, count(*) AS "rows", count(*) FILTER (NOT flag_any) AS unflagged,
    min(tpep_pickup_datetime) AS earliest, max(tpep_pickup_datetime) AS latest
FROM (SELECT *, date_diff('month', month_start, tpep_pickup_datetime::DATE)::INTEGER AS month_offset FROM monthly_trips)
WHERE month_offset IS DISTINCT FROM 0
GROUP BY file, month_offset
