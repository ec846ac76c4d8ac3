-- Distinct pickup zones of green trips picked up from 2020-06-01 to 2020-06-30.
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_zones
FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
