SELECT * FROM live_per_file WHERE "rows" > 0
