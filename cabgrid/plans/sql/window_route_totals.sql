SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, start_cell, end_cell,
       count(*) AS trips, max(dropoff_datetime) AS newest
FROM (SELECT *, unnest($dropoff_window_starts) AS window_start FROM $trips_with_cells)
WHERE pickup_datetime >= window_start AND pickup_datetime < window_end
GROUP BY ALL
