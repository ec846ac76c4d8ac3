-- uses: trips_per_zone
-- Pickup zone names with the fewest for-hire trips in October 2019.
SELECT zone, trips FROM trips_per_zone WHERE trips = (SELECT min(trips) FROM trips_per_zone)
