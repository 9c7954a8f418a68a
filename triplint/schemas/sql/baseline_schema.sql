SELECT *
FROM file_columns
SEMI JOIN (SELECT folder, min(file) AS file FROM used_files GROUP BY folder) USING (folder, file)
