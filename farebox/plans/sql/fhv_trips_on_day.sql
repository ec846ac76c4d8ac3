-- For-hire pickups on 2019-10-15 by date and by the 00:00:00-23:59:59 range.
SELECT CAST(count(*) FILTER (WHERE CAST(pickup_datetime AS DATE) = DATE '2019-10-15') AS BIGINT) AS by_date,
       CAST(count(*) FILTER (WHERE pickup_datetime BETWEEN TIMESTAMP '2019-10-15 00:00:00'
                                                        AND TIMESTAMP '2019-10-15 23:59:59') AS BIGINT) AS by_timestamp_range
FROM fhv_trips
