SELECT
    year, VendorID,
    CASE
        WHEN store_and_fwd_flag IS NULL THEN 'missing'
        WHEN regexp_full_match(store_and_fwd_flag, '[YN]') THEN 'valid'
        WHEN regexp_full_match(store_and_fwd_flag, ' *[YNyn] *') THEN 'mendable'
        WHEN regexp_full_match(store_and_fwd_flag, ' *') THEN 'blank'
        ELSE 'unreadable'
    END AS status,
    count(*) AS "rows", count(*) FILTER (NOT flag_any) AS unflagged
FROM flagged_trips
GROUP BY ALL
