SELECT
    grouping(year, VendorID, Borough)::INTEGER AS level, year, VendorID, Borough AS borough,
    count(*) AS "rows", count(*) FILTER (flag_any) AS flagged, 100 * avg(flag_any::INTEGER) AS flagged_pct
FROM flagged_trips
LEFT JOIN zone_lookup ON PULocationID = LocationID
GROUP BY CUBE (year, VendorID, Borough)
HAVING count(*) > 0
