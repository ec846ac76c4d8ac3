-- Yellow pickups per zone strictly within 17 hours before the latest pickup.
WITH counts AS (
    SELECT z.Zone AS zone, CAST(count(*) AS BIGINT) AS trips
    FROM yellow_trips y JOIN zones z ON y.PULocationID = z.LocationID
    WHERE y.tpep_pickup_datetime > (SELECT max(tpep_pickup_datetime) FROM yellow_trips) - INTERVAL 17 HOUR
    GROUP BY 1
)
SELECT zone, trips, CAST(row_number() OVER (ORDER BY trips DESC, zone ASC NULLS LAST) AS INTEGER) AS busy_rank
FROM counts
