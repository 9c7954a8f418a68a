SELECT * EXCLUDE (file, year), count(*) AS copies, count(DISTINCT file) AS files, min(file) AS first_file
FROM trips
GROUP BY ALL
HAVING count(*) > 1
