-- uses: stg_fhv_tripdata, dim_zones
-- Staged 2019 for-hire trips with both zones known; missing shared flag is 0.
WITH known AS (SELECT * FROM dim_zones WHERE borough != 'Unknown')
SELECT t.tripid, t.dispatching_base_num, CAST(coalesce(t.is_shared, 0) AS INTEGER) AS is_shared,
       t.affiliated_base_number,
       t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime
FROM stg_fhv_tripdata t
JOIN known p ON t.pickup_locationid = p.locationid
JOIN known d ON t.dropoff_locationid = d.locationid
