-- uses: stg_green_tripdata, stg_yellow_tripdata, stg_fhv_tripdata, dm_monthly_zone_revenue
-- Violation counts of the 13 declared data tests.
SELECT 'stg_green_tripdata' AS model, 'unique' AS test, 'tripid' AS column_name, 'warn' AS severity,
       CAST((SELECT count(*) FROM (SELECT tripid FROM stg_green_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'stg_green_tripdata', 'not_null', 'tripid', 'warn', CAST((SELECT count(*) FROM stg_green_tripdata WHERE tripid IS NULL) AS BIGINT)
UNION ALL SELECT 'stg_green_tripdata', 'relationships', 'pickup_locationid', 'warn',
       CAST((SELECT count(*) FROM stg_green_tripdata WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM zones)) AS BIGINT)
UNION ALL SELECT 'stg_green_tripdata', 'relationships', 'dropoff_locationid', 'error',
       CAST((SELECT count(*) FROM stg_green_tripdata WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM zones)) AS BIGINT)
UNION ALL SELECT 'stg_green_tripdata', 'accepted_values', 'payment_type', 'warn',
       CAST((SELECT count(*) FROM stg_green_tripdata WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT)
UNION ALL SELECT 'stg_yellow_tripdata', 'unique', 'tripid', 'warn',
       CAST((SELECT count(*) FROM (SELECT tripid FROM stg_yellow_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'stg_yellow_tripdata', 'not_null', 'tripid', 'warn', CAST((SELECT count(*) FROM stg_yellow_tripdata WHERE tripid IS NULL) AS BIGINT)
UNION ALL SELECT 'stg_yellow_tripdata', 'relationships', 'pickup_locationid', 'warn',
       CAST((SELECT count(*) FROM stg_yellow_tripdata WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM zones)) AS BIGINT)
UNION ALL SELECT 'stg_yellow_tripdata', 'relationships', 'dropoff_locationid', 'warn',
       CAST((SELECT count(*) FROM stg_yellow_tripdata WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM zones)) AS BIGINT)
UNION ALL SELECT 'stg_yellow_tripdata', 'accepted_values', 'payment_type', 'warn',
       CAST((SELECT count(*) FROM stg_yellow_tripdata WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT)
UNION ALL SELECT 'stg_fhv_tripdata', 'unique', 'tripid', 'warn',
       CAST((SELECT count(*) FROM (SELECT tripid FROM stg_fhv_tripdata WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'stg_fhv_tripdata', 'not_null', 'tripid', 'warn', CAST((SELECT count(*) FROM stg_fhv_tripdata WHERE tripid IS NULL) AS BIGINT)
UNION ALL SELECT 'dm_monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
       CAST((SELECT count(*) FROM dm_monthly_zone_revenue WHERE revenue_monthly_total_amount IS NULL) AS BIGINT)
