SELECT year, list(DISTINCT VendorID ORDER BY VendorID NULLS FIRST) AS vendors
FROM trips
GROUP BY year
