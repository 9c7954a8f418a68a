SELECT
    year, VendorID, payment_type,
    CASE
        WHEN fare_amount < 0 AND total_amount < 0 THEN 'both'
        WHEN fare_amount < 0 THEN 'fare_only'
        ELSE 'total_only'
    END AS kind,
    count(*) AS "rows",
    coalesce(sum(fare_amount) FILTER (fare_amount < 0 AND isfinite(fare_amount)), 0) AS negative_fares,
    coalesce(sum(total_amount) FILTER (total_amount < 0 AND isfinite(total_amount)), 0) AS negative_totals,
    100 * count(*) / max(vendor_trips) AS pct_of_vendor
FROM (SELECT *, count(*) OVER (PARTITION BY year, VendorID) AS vendor_trips FROM flagged_trips)
WHERE flag_negative_money
GROUP BY ALL
