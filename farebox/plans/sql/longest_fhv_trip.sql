-- For-hire trips tied at the longest duration, in fractional and whole hours.
WITH d AS (
    SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
           date_diff('second', pickup_datetime, dropOff_datetime) AS secs
    FROM fhv_trips WHERE pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL
)
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, secs / 3600.0 AS hours,
       CAST(trunc(secs / 3600.0) AS BIGINT) AS whole_hours
FROM d WHERE secs = (SELECT max(secs) FROM d)
