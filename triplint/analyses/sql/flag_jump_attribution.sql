WITH vendors AS (
    SELECT year, VendorID, count(*) / sum(count(*)) OVER (PARTITION BY year) AS s, avg(flag_any::INTEGER) AS r
    FROM flagged_trips
    WHERE year IS NOT NULL
    GROUP BY year, VendorID
),
pairs AS (
    SELECT
        coalesce(b.year, a.year + 1) AS year, coalesce(b.VendorID, a.VendorID) AS VendorID,
        coalesce(a.s, 0) AS s0, coalesce(b.s, 0) AS s1, coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1
    FROM vendors a
    FULL JOIN vendors b ON b.year = a.year + 1 AND a.VendorID IS NOT DISTINCT FROM b.VendorID
)
SELECT
    year, VendorID,
    NOT EXISTS (SELECT 1 FROM vendors v WHERE v.year < p.year AND v.VendorID IS NOT DISTINCT FROM p.VendorID) AS is_new,
    100 * (r1 - r0) * (s0 + s1) / 2 AS rate_effect,
    100 * (s1 - s0) * (r0 + r1) / 2 AS mix_effect
FROM pairs p
WHERE year IN (SELECT year FROM vendors) AND year - 1 IN (SELECT year FROM vendors)
