SELECT folder, c.file, column_name, b.data_type AS baseline_type, c.data_type
FROM file_columns c
JOIN baseline_columns b USING (folder, column_name)
WHERE c.data_type <> b.data_type
