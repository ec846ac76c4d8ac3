-- Distinct vendor codes of green trips.
SELECT DISTINCT VendorID FROM green_trips
