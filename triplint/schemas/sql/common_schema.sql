WITH renamed AS (
    SELECT
        folder, data_type,
        if(
            column_name = 'Airport_fee' AND NOT bool_or(column_name = 'airport_fee') OVER (PARTITION BY folder, file),
            'airport_fee',
            column_name
        ) AS column_name
    FROM file_columns
)
SELECT
    folder, column_name, list(DISTINCT data_type ORDER BY data_type) AS types,
    CASE
        WHEN count(DISTINCT nullif(data_type, 'null')) <= 1 THEN coalesce(max(nullif(data_type, 'null')), 'null')
        WHEN bool_and(data_type IN ('null', 'int8', 'int16', 'int32', 'int64')) THEN 'int64'
        WHEN bool_and(data_type IN ('null', 'int8', 'int16', 'int32', 'int64', 'float', 'double')) THEN 'double'
        ELSE 'conflict'
    END AS common_type,
    count(*) < files AS needs_fill
FROM renamed
JOIN (SELECT folder, count(*) AS files FROM used_files GROUP BY folder) USING (folder)
GROUP BY folder, column_name, files
