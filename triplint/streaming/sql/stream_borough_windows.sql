SELECT
    window_start, Borough AS borough,
    count(*) AS "rows", count(*) FILTER (flag_any) AS flagged, 100 * avg(flag_any::INTEGER) AS flagged_pct
FROM (SELECT *, tpep_pickup_datetime::DATE - unnest(range(7))::INTEGER AS window_start FROM live_flagged_trips)
LEFT JOIN zone_lookup ON PULocationID = LocationID
WHERE window_start IS NOT NULL
GROUP BY ALL
