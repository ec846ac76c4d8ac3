-- Every green trip row, unchanged.
SELECT * FROM green_trips
