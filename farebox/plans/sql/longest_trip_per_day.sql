-- Largest green trip distance per pickup date.
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips GROUP BY 1
