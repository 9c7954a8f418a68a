SELECT folder, file_name AS file, footer
FROM file_footers
WHERE footer IS NOT NULL AND file_name GLOB 'yellow_tripdata_*.parquet'
