-- Trip-time statistics per directed pair of yellow pickup and dropoff zone names.
SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
       CAST(min(s) AS BIGINT) AS min_trip_seconds, CAST(max(s) AS BIGINT) AS max_trip_seconds,
       CAST(sum(s) AS DOUBLE) / count(s) AS avg_trip_seconds, CAST(count(*) AS BIGINT) AS trips
FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM yellow_trips) y
JOIN zones p ON y.PULocationID = p.LocationID
JOIN zones d ON y.DOLocationID = d.LocationID
GROUP BY 1, 2
