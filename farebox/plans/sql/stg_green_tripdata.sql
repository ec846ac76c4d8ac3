-- Staged green trips: one row per vendor and pickup time, money as decimal(38,9).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, lpep_pickup_datetime
        ORDER BY lpep_dropoff_datetime NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST,
                 passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST,
                 tip_amount NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST,
                 store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
                 tolls_amount NULLS LAST, ehail_fee NULLS LAST, improvement_surcharge NULLS LAST,
                 trip_type NULLS LAST, congestion_surcharge NULLS LAST) AS rn
    FROM green_trips
    WHERE VendorID IS NOT NULL
)
SELECT
    md5(concat_ws('|', coalesce(CAST(length(CAST(VendorID AS VARCHAR)) AS VARCHAR) || ':' || CAST(VendorID AS VARCHAR), '_null_'),
                       coalesce(CAST(length(CAST(lpep_pickup_datetime AS VARCHAR)) AS VARCHAR) || ':' || CAST(lpep_pickup_datetime AS VARCHAR), '_null_'))) AS tripid,
    CAST(VendorID AS BIGINT) AS vendorid,
    CAST(RatecodeID AS BIGINT) AS ratecodeid,
    CAST(PULocationID AS BIGINT) AS pickup_locationid,
    CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    TRY_CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
    CAST(trip_type AS BIGINT) AS trip_type,
    TRY_CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
    TRY_CAST(extra AS DECIMAL(38,9)) AS extra,
    TRY_CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
    TRY_CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
    TRY_CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
    TRY_CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
    TRY_CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
    TRY_CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
    CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
    CASE coalesce(payment_type, 0)
        WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        ELSE 'EMPTY' END AS payment_type_description
FROM ranked
WHERE rn = 1
