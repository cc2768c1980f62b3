SELECT TIMESTAMP '2023-05-19 21:30:00' AS window_start, TIMESTAMP '2023-05-19 22:00:00' AS window_end,
       count(*) AS trips, count(DISTINCT (start_cell, end_cell)) AS routes
FROM $trips_with_cells
WHERE pickup_datetime BETWEEN window_start AND window_end
  AND dropoff_datetime BETWEEN window_start AND window_end
