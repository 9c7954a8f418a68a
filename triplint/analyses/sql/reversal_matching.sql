WITH numbered AS MATERIALIZED (
    SELECT file, total_amount, ride, row_number() OVER (PARTITION BY ride, total_amount < 0 ORDER BY file) AS n
    FROM (
        SELECT *, {
            vendor: VendorID, pickup: tpep_pickup_datetime, dropoff: tpep_dropoff_datetime,
            origin: PULocationID, destination: DOLocationID, amount: abs(total_amount)
        } AS ride
        FROM trips
        WHERE isfinite(total_amount)
    )
)
SELECT
    r.file, count(*) AS reversals,
    count(*) FILTER (c.file = r.file) AS paired_same_file,
    count(*) FILTER (c.file <> r.file) AS paired_other_file,
    count(*) FILTER (c.file IS NULL) AS unpaired,
    coalesce(sum(r.total_amount) FILTER (c.file IS NULL), 0) AS unpaired_amount
FROM numbered r
LEFT JOIN numbered c ON c.ride IS NOT DISTINCT FROM r.ride AND c.n = r.n AND c.total_amount > 0
WHERE r.total_amount < 0
GROUP BY r.file
