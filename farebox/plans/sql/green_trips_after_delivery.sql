-- uses: green_csv_records
-- Green trips once the 2020-12 files are delivered: a delivered trip stands for all earlier ones of its vendor and time.
WITH delivered AS (
    SELECT * EXCLUDE (source_file, line_number) FROM green_csv_records
    WHERE source_file LIKE 'green_tripdata_2020-12%' AND lpep_pickup_datetime IS NOT NULL
)
SELECT * FROM green_trips g
WHERE NOT EXISTS (
    SELECT 1 FROM delivered d WHERE d.VendorID = g.VendorID AND d.lpep_pickup_datetime = g.lpep_pickup_datetime
)
UNION ALL BY NAME
SELECT * FROM delivered
