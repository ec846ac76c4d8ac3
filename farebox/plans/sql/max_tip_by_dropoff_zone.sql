-- Largest tip per dropoff zone name for green trips picked up in 'Café Row'.
WITH picked AS (
    SELECT g.tip_amount, d.Zone AS dropoff_zone
    FROM green_trips g LEFT JOIN zones d ON g.DOLocationID = d.LocationID
    WHERE g.PULocationID = (SELECT LocationID FROM zones WHERE Zone = 'Café Row')
), tips AS (
    SELECT dropoff_zone, max(tip_amount) AS max_tip FROM picked GROUP BY 1
)
SELECT dropoff_zone, max_tip,
       CAST(row_number() OVER (ORDER BY max_tip DESC, dropoff_zone ASC NULLS LAST) AS INTEGER) AS tip_rank
FROM tips
