WITH layouts AS (
    SELECT folder, file, list([column_name, data_type] ORDER BY column_name) AS layout, count(column_name) AS width
    FROM used_files
    LEFT JOIN file_columns USING (folder, file)
    GROUP BY ALL
),
changes AS (
    SELECT *, layout IS DISTINCT FROM lag(layout) OVER (PARTITION BY folder ORDER BY file) AS changed FROM layouts
)
SELECT
    folder, era, min(file) AS first_file, max(file) AS last_file, count(*) AS files, max(width)::INTEGER AS n_columns
FROM (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY folder ORDER BY file)::INTEGER AS era FROM changes)
GROUP BY folder, era
