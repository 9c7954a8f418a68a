SELECT
    year, VendorID,
    CASE WHEN flag_equal_time THEN 'equal' WHEN flag_dst_fallback THEN 'dst_like' ELSE 'non_dst' END AS kind,
    CASE
        WHEN seconds = 0 THEN 'zero'
        WHEN seconds <= 60 THEN 'minute'
        WHEN seconds <= 3600 THEN 'hour'
        WHEN seconds <= 86400 THEN 'day'
        ELSE 'longer'
    END AS band,
    count(*) AS "rows", max(seconds) AS max_lead_seconds
FROM (
    SELECT *, date_diff('microsecond', tpep_dropoff_datetime, tpep_pickup_datetime) / 1e6 AS seconds
    FROM flagged_trips
    WHERE flag_equal_time OR flag_reverse_time
)
GROUP BY ALL
