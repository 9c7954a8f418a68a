WITH texts AS (
    SELECT
        unnest(['VendorID', 'passenger_count', 'RatecodeID', 'PULocationID', 'DOLocationID']) AS column_name,
        unnest([VendorID, passenger_count, RatecodeID, PULocationID, DOLocationID]) AS raw_text
    FROM trips_text
),
parsed AS (
    SELECT column_name, raw_text, count(*) AS "rows", TRY_CAST(trim(raw_text, ' ') AS DOUBLE) AS loose
    FROM texts
    GROUP BY column_name, raw_text
)
SELECT
    column_name, raw_text, "rows",
    CASE
        WHEN regexp_full_match(trim(raw_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(loose)
        THEN loose
    END AS number,
    coalesce(CASE column_name
        WHEN 'VendorID' THEN number IN (1, 2, 6, 7)
        WHEN 'passenger_count' THEN number IN (1, 2, 3, 4, 5, 6)
        WHEN 'RatecodeID' THEN number IN (1, 2, 3, 4, 5, 6, 99)
        ELSE number = trunc(number) AND number BETWEEN 1 AND 265
    END, false) AS "valid",
    CASE WHEN trunc(number) BETWEEN 0 AND if(column_name LIKE '%LocationID', 65535, 255) THEN trunc(number) END
        ::INTEGER AS "stored"
FROM parsed
