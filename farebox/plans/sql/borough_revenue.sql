-- Total amount per pickup borough for green trips picked up on 2019-09-18.
WITH totals AS (
    SELECT z.Borough AS borough, CAST(sum(CAST(g.total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_amount
    FROM green_trips g LEFT JOIN zones z ON g.PULocationID = z.LocationID
    WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-09-18'
    GROUP BY 1
)
SELECT borough, total_amount,
       CAST(row_number() OVER (ORDER BY total_amount DESC, borough ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM totals
