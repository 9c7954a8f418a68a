SELECT
    tpep_pickup_datetime::DATE AS night, year,
    CASE
        WHEN year(tpep_pickup_datetime) NOT BETWEEN 2021 AND 2025 THEN 'night_not_in_calendar'
        WHEN flag_dst_fallback THEN 'recognised'
        ELSE 'other_year_file'
    END AS verdict,
    count(*) AS "rows"
FROM flagged_trips
WHERE flag_reverse_time
    AND date_trunc('hour', tpep_pickup_datetime) = date_trunc('hour', tpep_dropoff_datetime)
    AND strftime(tpep_pickup_datetime, '%b %a %H') = 'Nov Sun 01' AND day(tpep_pickup_datetime) <= 7
GROUP BY ALL
