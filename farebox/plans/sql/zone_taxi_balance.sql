-- uses: fact_trips
-- Each trip is a pickup in one zone and hour and a dropoff in another.
WITH hours AS (
    SELECT locationid, hour_start, zone, count(*) FILTER (WHERE pickup) AS pickups, count(*) FILTER (WHERE NOT pickup) AS dropoffs
    FROM (
        SELECT pickup_locationid AS locationid, date_trunc('hour', pickup_datetime) AS hour_start, pickup_zone AS zone, true AS pickup FROM fact_trips
        UNION ALL
        SELECT dropoff_locationid, date_trunc('hour', dropoff_datetime), dropoff_zone, false FROM fact_trips
    ) GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_arrivals,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY locationid, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_balance
FROM hours
