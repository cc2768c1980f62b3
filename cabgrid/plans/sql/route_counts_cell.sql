SELECT start_cell, end_cell, count(*) AS trips, count(DISTINCT medallion) AS cabs,
       min(dropoff_datetime) AS first_dropoff, max(dropoff_datetime) AS last_dropoff
FROM $trips_with_cells
GROUP BY ALL
