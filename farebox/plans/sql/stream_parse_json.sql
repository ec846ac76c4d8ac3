-- Trip messages decoded to seven typed columns; NaN is NULL; invalid JSON gives all NULL.
WITH m AS (
    SELECT "partition", "offset", regexp_replace(decode(value), ':\s*NaN', ': null', 'g') AS v FROM trip_messages
), j AS (
    SELECT "partition", "offset", CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS p FROM m
)
SELECT "partition", "offset",
       p ->> 'lpep_pickup_datetime' AS lpep_pickup_datetime,
       p ->> 'lpep_dropoff_datetime' AS lpep_dropoff_datetime,
       TRY_CAST(p ->> 'PULocationID' AS INTEGER) AS PULocationID,
       TRY_CAST(p ->> 'DOLocationID' AS INTEGER) AS DOLocationID,
       TRY_CAST(p ->> 'passenger_count' AS DOUBLE) AS passenger_count,
       TRY_CAST(p ->> 'trip_distance' AS DOUBLE) AS trip_distance,
       TRY_CAST(p ->> 'tip_amount' AS DOUBLE) AS tip_amount
FROM j
