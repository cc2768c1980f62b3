WITH kept AS MATERIALIZED $trips_with_cells,
moments AS (SELECT DISTINCT dropoff_datetime AS window_end FROM kept),
ranked AS (
    SELECT window_end, start_cell || '>' || end_cell AS route,
           row_number() OVER (PARTITION BY window_end
                              ORDER BY count(*) DESC, max(dropoff_datetime) DESC, start_cell, end_cell) AS place
    FROM moments
    JOIN kept ON greatest(pickup_datetime, dropoff_datetime) <= window_end
             AND least(pickup_datetime, dropoff_datetime) >= window_end - INTERVAL 30 MINUTE
    GROUP BY window_end, start_cell, end_cell
    QUALIFY place <= 10),
lists AS (
    SELECT window_end, coalesce(string_agg(route, ',' ORDER BY place), '') AS top_routes
    FROM moments
    LEFT JOIN ranked USING (window_end)
    GROUP BY ALL)
SELECT * FROM lists QUALIFY top_routes IS DISTINCT FROM lag(top_routes) OVER (ORDER BY window_end)
