-- Rows, zero-fare rows and distinct pickup zones of green trips picked up in 2020.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fare_rows,
       CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_zones
FROM green_trips WHERE extract(year FROM lpep_pickup_datetime) = 2020
