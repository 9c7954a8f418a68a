SELECT
    file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
    date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime + INTERVAL 1 HOUR) / 1e6 AS repaired_seconds,
    if(isfinite(trip_distance) AND trip_distance > 0, trip_distance * 3600 / repaired_seconds, NULL) AS repaired_mph
FROM flagged_trips
WHERE flag_dst_fallback
