-- The trips of files named for a real month, with the first day of that month.
SELECT *, (left(right(file, 15), 7) || '-01')::DATE AS month_start, left(right(file, 15), 7) AS month
FROM flagged_trips
WHERE regexp_matches(file, '[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
