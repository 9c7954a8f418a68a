SELECT
    files, first_year, last_year, "rows",
    flag_any AS flagged,
    coalesce(((10000000 * flagged // nullif("rows", 0) + 5) // 10) / 10000, 0) AS flagged_pct,
    "rows" - flag_any AS clean,
    coalesce(((10000000 * clean // nullif("rows", 0) + 5) // 10) / 10000, 0) AS clean_pct,
    * EXCLUDE (files, first_year, last_year, "rows", flag_any)
FROM (
    SELECT
        count(*) AS files, min(year) AS first_year, max(year) AS last_year,
        coalesce(sum(COLUMNS(* EXCLUDE (file, year))), 0)::BIGINT
    FROM per_file
)
