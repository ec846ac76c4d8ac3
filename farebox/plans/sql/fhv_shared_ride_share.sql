-- Trips, shared trips and shared share per for-hire pickup zone name and pickup month.
SELECT z.Zone AS zone, CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS trip_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE f.SR_Flag = '1') AS BIGINT) AS shared_trips,
       CAST(count(*) FILTER (WHERE f.SR_Flag = '1') AS DOUBLE) / count(*) AS shared_share
FROM fhv_trips f LEFT JOIN zones z ON f.PUlocationID = z.LocationID
GROUP BY 1, 2
