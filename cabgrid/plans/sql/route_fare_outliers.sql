SELECT medallion, hack_license, pickup_datetime, dropoff_datetime, start_cell, end_cell, fare_amount,
       median(fare_amount) OVER route AS median_fare
FROM $trips_with_cells
WHERE isfinite(fare_amount)
WINDOW route AS (PARTITION BY start_cell, end_cell)
QUALIFY count(*) OVER route >= 5 AND (fare_amount > 4 * median_fare OR fare_amount < median_fare / 4)
