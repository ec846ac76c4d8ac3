-- Green rows with a vendor outside 1-2, passengers not above 0, or distance not above 0.
WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE VendorID IS NULL OR VendorID NOT IN (1, 2)) AS BIGINT) AS unknown_vendor,
           CAST(count(*) FILTER (WHERE passenger_count IS NULL OR NOT (passenger_count > 0)) AS BIGINT) AS bad_passengers,
           CAST(count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR NOT (trip_distance > 0)) AS BIGINT) AS bad_distance
    FROM green_trips
)
SELECT *, unknown_vendor = 0 AND bad_passengers = 0 AND bad_distance = 0 AS passed FROM c
