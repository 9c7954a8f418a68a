WITH zones AS (
    SELECT year, LocationID, Borough, "Zone", n, f, count(*) AS "rows", count(*) FILTER (flag_any) AS flagged
    FROM (
        SELECT *, count(*) OVER (PARTITION BY year) AS n, sum(flag_any::INTEGER) OVER (PARTITION BY year) AS f
        FROM flagged_trips
    )
    JOIN zone_lookup ON PULocationID = LocationID
    GROUP BY ALL
)
SELECT
    year, row_number() OVER (PARTITION BY year ORDER BY flagged * n - "rows" * f DESC, LocationID)::INTEGER AS position,
    LocationID, Borough, "Zone", "rows", flagged, (flagged * n - "rows" * f) / n AS excess
FROM zones
QUALIFY position <= 10
