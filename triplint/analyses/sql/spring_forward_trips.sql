WITH timed AS (
    SELECT
        *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        strftime(pickup, '%b %a') = 'Mar Sun' AND day(pickup) BETWEEN 8 AND 14 AS starts_that_day,
        strftime(dropoff, '%b %a') = 'Mar Sun' AND day(dropoff) BETWEEN 8 AND 14 AS ends_that_day,
        CASE
            WHEN starts_that_day AND hour(pickup) = 2 THEN {night: pickup::DATE, kind: 'impossible'}
            WHEN ends_that_day AND hour(dropoff) = 2 THEN {night: dropoff::DATE, kind: 'impossible'}
            WHEN starts_that_day AND pickup::DATE = dropoff::DATE AND hour(pickup) < 2 AND hour(dropoff) > 2
                THEN {night: pickup::DATE, kind: 'stretched'}
        END AS finding
    FROM flagged_trips
)
SELECT
    finding.night AS night, VendorID, finding.kind AS kind,
    count(*) AS "rows", count(*) FILTER (NOT flag_any) AS unflagged
FROM timed
WHERE finding.kind IS NOT NULL
GROUP BY ALL
