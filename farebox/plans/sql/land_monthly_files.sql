-- uses: green_csv_records
-- Green records of the twelve 2019 files with service, year and month from the file name.
SELECT 'green' AS service, CAST(substr(source_file, 16, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 21, 2) AS INTEGER) AS month, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_csv_records WHERE source_file LIKE 'green_tripdata_2019-%'
