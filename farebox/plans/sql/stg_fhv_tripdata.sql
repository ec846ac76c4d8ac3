-- Staged for-hire trips picked up in 2019, repeats kept.
SELECT
    md5(concat_ws('|', coalesce(CAST(length(CAST(dispatching_base_num AS VARCHAR)) AS VARCHAR) || ':' || CAST(dispatching_base_num AS VARCHAR), '_null_'),
                       coalesce(CAST(length(CAST(pickup_datetime AS VARCHAR)) AS VARCHAR) || ':' || CAST(pickup_datetime AS VARCHAR), '_null_'))) AS tripid,
    dispatching_base_num,
    TRY_CAST(SR_Flag AS DECIMAL(38,9)) AS is_shared,
    Affiliated_base_number AS affiliated_base_number,
    CAST(PUlocationID AS BIGINT) AS pickup_locationid,
    CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
    pickup_datetime,
    dropOff_datetime AS dropoff_datetime
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
