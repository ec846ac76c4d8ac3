-- uses: fact_trips, fact_fhv_trips
-- Trips per service and pickup month from the facts, densely ranked within the month.
WITH counts AS (
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, CAST(count(*) AS BIGINT) AS trips
    FROM (SELECT service_type, pickup_datetime FROM fact_trips
          UNION ALL SELECT 'FHV', pickup_datetime FROM fact_fhv_trips)
    GROUP BY 1, 2
)
SELECT service_type, trip_month, trips,
       CAST(dense_rank() OVER (PARTITION BY trip_month ORDER BY trips DESC) AS INTEGER) AS rank_in_month
FROM counts
