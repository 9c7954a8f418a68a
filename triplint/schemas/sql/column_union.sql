SELECT
    folder, column_name, row_number() OVER (PARTITION BY folder ORDER BY first_file, place)::INTEGER AS ordinal,
    first_file, last_file, files_with, files - files_with AS files_without
FROM (
    SELECT
        folder, column_name, min(file) AS first_file, max(file) AS last_file,
        arg_min(ordinal, file) AS place, count(*) AS files_with
    FROM file_columns
    GROUP BY ALL
)
JOIN (SELECT folder, count(*) AS files FROM used_files GROUP BY folder) USING (folder)
