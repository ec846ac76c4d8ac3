-- uses: green_csv_records
-- Green records of 2020-10..12 with passengers and distance above 0, snake-case names and pickup date.
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS ratecode_id, PULocationID AS pulocation_id, DOLocationID AS dolocation_id,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
       CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_csv_records
WHERE (source_file LIKE 'green_tripdata_2020-10%' OR source_file LIKE 'green_tripdata_2020-11%'
       OR source_file LIKE 'green_tripdata_2020-12%')
  AND passenger_count > 0 AND trip_distance > 0 AND NOT isnan(trip_distance)
