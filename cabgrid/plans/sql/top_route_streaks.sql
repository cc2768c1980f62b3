SELECT start_cell, end_cell, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       count(*) AS windows, min(route_rank) AS best_rank
FROM (
    SELECT *, epoch(window_start) / 600
              - row_number() OVER (PARTITION BY start_cell, end_cell ORDER BY window_start) AS streak
    FROM $sliding_top_routes)
GROUP BY start_cell, end_cell, streak
