SELECT
    folder, file, status,
    CASE status WHEN 'accepted' THEN left(right(file, 15), 4)::INTEGER END AS year,
    CASE status WHEN 'accepted' THEN rank() OVER (PARTITION BY folder, status ORDER BY file)::INTEGER END AS position
FROM (
    SELECT
        folder, file_name AS file,
        CASE
            WHEN NOT (file_name GLOB 'yellow_tripdata_*.parquet') THEN 'ignored'
            WHEN regexp_matches(file_name, '[0-9]{4}-[0-9]{2}\.parquet$') THEN 'accepted'
            ELSE 'bad_name'
        END AS status
    FROM file_footers
)
