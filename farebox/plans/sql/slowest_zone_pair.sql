-- uses: zone_pair_trip_stats
-- Zone pairs with the highest average trip time.
SELECT * FROM zone_pair_trip_stats
WHERE avg_trip_seconds = (SELECT max(avg_trip_seconds) FROM zone_pair_trip_stats)
