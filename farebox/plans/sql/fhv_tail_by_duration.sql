-- The ten longest for-hire trips, shortest of them first.
WITH d AS (
    SELECT *, date_diff('second', pickup_datetime, dropOff_datetime) AS secs
    FROM fhv_trips WHERE pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY secs DESC, pickup_datetime DESC NULLS LAST,
        dispatching_base_num DESC NULLS LAST, PUlocationID DESC NULLS LAST, DOlocationID DESC NULLS LAST,
        SR_Flag DESC NULLS LAST, Affiliated_base_number DESC NULLS LAST) AS back
    FROM d
)
SELECT CAST(row_number() OVER (ORDER BY back DESC) AS INTEGER) AS position, dispatching_base_num, pickup_datetime,
       dropOff_datetime AS dropoff_datetime, CAST(secs AS BIGINT) AS duration_seconds
FROM ordered WHERE back <= 10
