SELECT
    *,
    CASE WHEN trunc(raw_value) BETWEEN 0 AND if(column_name LIKE '%LocationID', 65535, 255) THEN trunc(raw_value) END
        ::INTEGER AS "stored",
    CASE
        WHEN raw_value IS NULL THEN 'was_null'
        WHEN "stored" IS NULL THEN 'lost'
        WHEN "stored" <> raw_value THEN 'changed'
        ELSE 'kept'
    END AS effect
FROM (SELECT year, column_name, raw_value, count(*) AS "rows" FROM invalid_codes GROUP BY ALL)
