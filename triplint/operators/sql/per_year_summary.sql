SELECT
    year,
    sum("rows")::BIGINT AS "rows",
    sum(flag_any)::BIGINT AS flagged,
    ((10000000 * sum(flag_any) // nullif(sum("rows"), 0) + 5) // 10) / 10000 AS flagged_pct
FROM per_file
GROUP BY year
