SELECT folder, file, column_name FROM used_files JOIN all_columns USING (folder)
EXCEPT
SELECT folder, file, column_name FROM file_columns
