-- uses: stg_green_tripdata, stg_yellow_tripdata, dim_zones
-- Green and yellow staged trips with both zones known (borough not Unknown).
WITH trips AS (
    SELECT *, 'Green' AS service_type FROM stg_green_tripdata
    UNION ALL BY NAME
    SELECT *, 'Yellow' AS service_type FROM stg_yellow_tripdata
), known AS (
    SELECT * FROM dim_zones WHERE borough != 'Unknown'
)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM trips t
JOIN known p ON t.pickup_locationid = p.locationid
JOIN known d ON t.dropoff_locationid = d.locationid
