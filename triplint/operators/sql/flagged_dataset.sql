SELECT
    * REPLACE (
        TRY_CAST(VendorID AS UTINYINT)::SMALLINT AS VendorID,
        TRY_CAST(trunc(passenger_count) AS UTINYINT)::SMALLINT AS passenger_count,
        TRY_CAST(trunc(RatecodeID) AS UTINYINT)::SMALLINT AS RatecodeID,
        TRY_CAST(PULocationID AS USMALLINT)::INTEGER AS PULocationID,
        TRY_CAST(DOLocationID AS USMALLINT)::INTEGER AS DOLocationID
    ),
    CASE WHEN flag_invalid_vendor_id THEN VendorID::DOUBLE END AS raw_invalid_VendorID,
    CASE WHEN flag_invalid_passenger_count THEN passenger_count END AS raw_invalid_passenger_count,
    CASE WHEN flag_invalid_ratecode_id THEN RatecodeID END AS raw_invalid_RatecodeID,
    CASE WHEN flag_invalid_pu_location_id THEN PULocationID::DOUBLE END AS raw_invalid_PULocationID,
    CASE WHEN flag_invalid_do_location_id THEN DOLocationID::DOUBLE END AS raw_invalid_DOLocationID
FROM flagged_trips
