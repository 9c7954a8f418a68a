SELECT VendorID, tpep_pickup_datetime::DATE AS day, count(*) AS "rows", count(*) FILTER (flag_any) AS flagged
FROM live_flagged_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY VendorID, day
HAVING count(*) >= 3 AND avg(flag_any::INTEGER) > 0.5
