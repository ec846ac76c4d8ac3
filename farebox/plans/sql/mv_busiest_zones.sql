-- uses: trailing_window_pickups
-- The maintained view equals the batch answer over the whole table.
SELECT * FROM trailing_window_pickups
