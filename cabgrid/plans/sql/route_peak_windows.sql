WITH kept AS MATERIALIZED $trips_with_cells,
moments AS (SELECT start_cell, end_cell, dropoff_datetime AS window_end, count(*) AS dropoffs FROM kept GROUP BY ALL),
counts AS (
    SELECT m.*, count(k.start_cell) AS n
    FROM moments m
    LEFT JOIN kept k ON k.start_cell = m.start_cell AND k.end_cell = m.end_cell
                    AND pickup_datetime BETWEEN window_end - INTERVAL 30 MINUTE AND window_end
                    AND dropoff_datetime BETWEEN window_end - INTERVAL 30 MINUTE AND window_end
    GROUP BY ALL)
SELECT start_cell, end_cell, max(n) AS peak_trips, first(window_end ORDER BY n DESC, window_end) AS peak_end,
       sum(dropoffs)::bigint AS trips
FROM counts
GROUP BY ALL
