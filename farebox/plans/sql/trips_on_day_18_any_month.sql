-- Green trips whose pickup and dropoff both fall on day 18 of any month.
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE extract(day FROM lpep_pickup_datetime) = 18 AND extract(day FROM lpep_dropoff_datetime) = 18
