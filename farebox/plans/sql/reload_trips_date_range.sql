-- uses: green_csv_records
-- Stored trips outside 2020-06-01..30, plus file rows of the 2020-06 files dated inside it.
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, CAST(lpep_pickup_datetime AS DATE) AS pickup_date
FROM green_trips
WHERE NOT (CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2020-06-01' AND DATE '2020-06-30')
   OR lpep_pickup_datetime IS NULL
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, CAST(lpep_pickup_datetime AS DATE) AS pickup_date
FROM green_csv_records
WHERE source_file LIKE 'green_tripdata_2020-06%'
  AND CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
