SELECT $newest_dropoff - INTERVAL 30 MINUTE AS window_start, $newest_dropoff AS window_end,
       count(*) AS trips, count(DISTINCT ($pickup_cell, $dropoff_cell)) AS routes
FROM $trips_in_window
