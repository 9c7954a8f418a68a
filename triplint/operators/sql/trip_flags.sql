SELECT * EXCLUDE (trip_distance, payment_type, extra, tip_amount, tolls_amount, airport_fee, cbd_congestion_fee)
FROM flagged_trips
