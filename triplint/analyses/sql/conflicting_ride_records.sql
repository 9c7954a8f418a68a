WITH timed AS (
    SELECT *, (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)::VARCHAR AS ride
    FROM all_records
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), marked AS (
    SELECT *, coalesce(fare_amount < 0 OR total_amount < 0, false) AND EXISTS (
        SELECT 1 FROM timed AS other
        WHERE other.ride = timed.ride
            AND other.fare_amount IS NOT DISTINCT FROM -timed.fare_amount
            AND other.total_amount IS NOT DISTINCT FROM -timed.total_amount
    ) AS reverses
    FROM timed
), counted AS (
    SELECT *, count(*) FILTER (reverses) OVER (PARTITION BY ride) AS ride_reversals FROM marked
)
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    count(*) AS records,
    max(ride_reversals) AS reversals,
    count(DISTINCT (
        passenger_count, RatecodeID, payment_type, fare_amount, extra, tip_amount, tolls_amount, total_amount,
        airport_fee, cbd_congestion_fee
    )) AS versions,
    list_filter([
        IF(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
        IF(count(DISTINCT [RatecodeID]) > 1, 'RatecodeID', NULL),
        IF(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        IF(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
        IF(count(DISTINCT [extra]) > 1, 'extra', NULL),
        IF(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
        IF(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
        IF(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
        IF(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL),
        IF(count(DISTINCT [cbd_congestion_fee]) > 1, 'cbd_congestion_fee', NULL)
    ], lambda name: name IS NOT NULL) AS differing,
    min(file) AS first_file,
    max(file) AS last_file,
    min(total_amount) FILTER (isfinite(total_amount)) AS min_total,
    max(total_amount) FILTER (isfinite(total_amount)) AS max_total
FROM counted
WHERE NOT reverses
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
HAVING versions > 1
