-- uses: dm_monthly_zone_revenue
-- The stored revenue mart equals the mart model.
SELECT * FROM dm_monthly_zone_revenue
