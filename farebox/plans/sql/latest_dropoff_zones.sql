-- Dropoff zone of the yellow trips at the latest dropoff time.
SELECT z.Zone AS taxi_zone, y.tpep_dropoff_datetime AS latest_dropoff_time
FROM yellow_trips y JOIN zones z ON y.DOLocationID = z.LocationID
WHERE y.tpep_dropoff_datetime = (SELECT max(tpep_dropoff_datetime) FROM yellow_trips)
