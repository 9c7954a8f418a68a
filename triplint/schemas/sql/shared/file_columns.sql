SELECT
    folder, file, row_number() OVER (PARTITION BY folder, file ORDER BY place)::INTEGER AS ordinal,
    entry.name AS column_name, entry.data_type AS data_type
FROM (
    SELECT *
    FROM (SELECT folder, file, unnest(footer) AS entry, generate_subscripts(footer, 1) AS place FROM used_files)
    WHERE entry.name IS NOT NULL AND entry.data_type IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY folder, file, entry.name)
)
