-- uses: zone_pair_trip_stats
-- Zone pairs whose longest trip is at least ten times their average.
SELECT * FROM zone_pair_trip_stats WHERE max_trip_seconds >= 10 * avg_trip_seconds
