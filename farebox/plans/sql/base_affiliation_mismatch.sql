-- For-hire trips whose affiliated base is not the dispatching one, per base and pickup month.
SELECT upper(trim(dispatching_base_num)) AS base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trim(Affiliated_base_number) <> '') AS BIGINT) AS affiliated_trips,
       CAST(count(*) FILTER (WHERE trim(Affiliated_base_number) <> ''
                             AND upper(trim(Affiliated_base_number)) <> upper(trim(dispatching_base_num))) AS BIGINT) AS mismatched_trips,
       mismatched_trips / nullif(affiliated_trips, 0) AS mismatch_share
FROM fhv_trips GROUP BY 1, 2
