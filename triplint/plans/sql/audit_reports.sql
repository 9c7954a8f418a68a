SELECT * FROM per_file
