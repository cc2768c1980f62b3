SELECT start_cell, end_cell, count(*) AS trips, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM (SELECT *, epoch(dropoff_datetime - pickup_datetime) AS seconds FROM $trips_with_cells)
WHERE seconds > 0
GROUP BY ALL
