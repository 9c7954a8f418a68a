WITH times AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime AS gap_end
    FROM trips
    WHERE VendorID IN (1, 2, 6, 7) AND ends_with(file, strftime(tpep_pickup_datetime, '%Y-%m.parquet'))
)
SELECT
    VendorID,
    row_number() OVER (PARTITION BY VendorID ORDER BY gap_end - gap_start DESC, gap_start)::INTEGER AS position,
    gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM (SELECT *, lag(gap_end) OVER (PARTITION BY VendorID ORDER BY gap_end) AS gap_start FROM times)
WHERE gap_start IS NOT NULL
QUALIFY position <= 10
