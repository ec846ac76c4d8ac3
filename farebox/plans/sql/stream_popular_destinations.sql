-- uses: stream_parse_json
-- Messages per five-minute publish-time window and dropoff zone, ranked.
WITH c AS (
    SELECT to_timestamp(floor(epoch(t."timestamp") / 300) * 300) AS window_start, d.DOLocationID,
           CAST(count(*) AS BIGINT) AS total_count
    FROM stream_parse_json d JOIN trip_messages t ON d."partition" = t."partition" AND d."offset" = t."offset"
    GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DOLocationID, total_count,
       CAST(row_number() OVER (ORDER BY total_count DESC, window_start ASC, DOLocationID ASC NULLS LAST) AS INTEGER) AS count_rank
FROM c
