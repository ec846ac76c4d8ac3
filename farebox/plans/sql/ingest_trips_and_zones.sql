-- uses: green_csv_records
-- Green records of the 2019-03 files, typed.
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_csv_records WHERE source_file LIKE 'green_tripdata_2019-03%'
