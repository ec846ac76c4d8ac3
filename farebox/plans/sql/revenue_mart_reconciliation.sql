-- uses: stg_green_tripdata, stg_yellow_tripdata, fact_trips
-- Raw rows less those without vendor less staged rows are repeats; staged rows less the fact's are in unknown zones.
WITH amounts AS (
    SELECT 'Green' AS s, lpep_pickup_datetime AS t, total_amount AS a, VendorID AS v FROM green_trips
    UNION ALL SELECT 'Yellow', tpep_pickup_datetime, total_amount, VendorID FROM yellow_trips
), raw AS (
    SELECT s, CAST(date_trunc('month', t) AS DATE) AS m, count(*) AS n, sum(CAST(a AS DECIMAL(38,9))) AS a,
           count(*) FILTER (WHERE v IS NULL) AS nv, coalesce(sum(CAST(a AS DECIMAL(38,9))) FILTER (WHERE v IS NULL), 0) AS av
    FROM amounts GROUP BY ALL
), staged AS (
    SELECT s, CAST(date_trunc('month', pickup_datetime) AS DATE) AS m, count(*) AS n, sum(total_amount) AS a
    FROM (SELECT 'Green' AS s, * FROM stg_green_tripdata UNION ALL BY NAME SELECT 'Yellow' AS s, * FROM stg_yellow_tripdata) GROUP BY ALL
), fact AS (
    SELECT service_type AS s, CAST(date_trunc('month', pickup_datetime) AS DATE) AS m, count(*) AS n, sum(total_amount) AS a
    FROM fact_trips GROUP BY ALL
)
SELECT r.s AS service_type, r.m AS trip_month, r.n AS raw_trips, r.a AS raw_amount,
       r.nv AS no_vendor_trips, r.av AS no_vendor_amount,
       r.n - r.nv - coalesce(g.n, 0) AS repeat_trips, r.a - r.av - coalesce(g.a, 0) AS repeat_amount,
       coalesce(g.n, 0) - coalesce(f.n, 0) AS unknown_zone_trips, coalesce(g.a, 0) - coalesce(f.a, 0) AS unknown_zone_amount,
       coalesce(f.n, 0) AS mart_trips, coalesce(f.a, 0) AS mart_amount
FROM raw r LEFT JOIN staged g ON r.s = g.s AND r.m = g.m LEFT JOIN fact f ON r.s = f.s AND r.m = f.m
