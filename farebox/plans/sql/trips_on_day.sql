-- Green trips that start and end on 2019-09-18.
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-09-18'
  AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2019-09-18'
