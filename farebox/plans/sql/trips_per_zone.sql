-- For-hire trips picked up in October 2019 per pickup zone name.
SELECT z.Zone AS zone, CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips f LEFT JOIN zones z ON f.PUlocationID = z.LocationID
WHERE f.pickup_datetime >= TIMESTAMP '2019-10-01' AND f.pickup_datetime < TIMESTAMP '2019-11-01'
GROUP BY 1
