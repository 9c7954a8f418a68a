WITH uses AS (
    SELECT
        year, tpep_pickup_datetime::DATE AS day,
        unnest(['VendorID', 'RatecodeID', 'payment_type']) AS column_name,
        unnest([VendorID, RatecodeID, payment_type]) AS code
    FROM trips
)
SELECT year, column_name, status, count(*) AS "rows"
FROM (
    SELECT *, CASE
        WHEN code IS NULL THEN 'missing'
        WHEN NOT EXISTS (SELECT 1 FROM code_book b WHERE b.column_name = u.column_name AND b.code = u.code)
            THEN 'unknown'
        WHEN day IS NULL THEN 'undated'
        WHEN EXISTS (
            SELECT 1 FROM code_book b
            WHERE b.column_name = u.column_name AND b.code = u.code
                AND u.day BETWEEN coalesce(valid_from, u.day) AND coalesce(valid_to, u.day)
        ) THEN 'valid'
        ELSE 'out_of_period'
    END AS status
    FROM uses u
)
GROUP BY ALL
