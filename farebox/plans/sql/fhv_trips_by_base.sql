-- For-hire trips per trimmed, upper-cased dispatching base and pickup month.
SELECT upper(trim(dispatching_base_num)) AS base_num,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE SR_Flag = '1') AS BIGINT) AS shared_trips,
       CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS spellings
FROM fhv_trips GROUP BY 1, 2
