SELECT
    side, location_id, coalesce(location_id BETWEEN 1 AND 265, false) AS in_range,
    LocationID IS NOT NULL AS in_lookup, "Zone" AS "zone", count(*) AS "rows"
FROM (SELECT unnest(['pickup', 'dropoff']) AS side, unnest([PULocationID, DOLocationID]) AS location_id FROM trips)
LEFT JOIN zone_lookup ON location_id = LocationID
WHERE NOT in_range OR NOT in_lookup
GROUP BY ALL
