WITH lacking AS (
    SELECT f.folder, f.file, list(a.column_name ORDER BY a.ordinal) AS missing
    FROM used_files f
    JOIN all_columns a USING (folder)
    ANTI JOIN file_columns c USING (folder, file, column_name)
    GROUP BY ALL
),
present AS (
    SELECT
        c.folder, c.file, count(*) AS n_columns,
        list(c.column_name ORDER BY c.ordinal) FILTER (b.data_type IS NULL) AS extra,
        list(c.column_name || ': ' || b.data_type || ' -> ' || c.data_type ORDER BY c.ordinal)
            FILTER (b.data_type <> c.data_type) AS type_changes
    FROM file_columns c
    LEFT JOIN baseline_columns b USING (folder, column_name)
    GROUP BY ALL
)
SELECT
    folder, file, coalesce(n_columns, 0)::INTEGER AS n_columns,
    coalesce(missing, []) AS missing, coalesce(extra, []) AS extra, coalesce(type_changes, []) AS type_changes
FROM lacking
FULL JOIN present USING (folder, file)
WHERE coalesce(lacking.missing, present.extra, present.type_changes) IS NOT NULL
