SELECT folder, file, column_name FROM file_columns ANTI JOIN baseline_columns USING (folder, column_name)
