-- uses: fact_trips
-- Revenue and trips per pickup borough, pickup month and service.
SELECT pickup_borough AS borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_total_amount,
       CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_fare,
       CAST(count(*) AS BIGINT) AS trips
FROM fact_trips GROUP BY 1, 2, 3
