SELECT start_cell,
       row_number() OVER (PARTITION BY start_cell
                          ORDER BY trips DESC, last_dropoff DESC, end_cell)::int AS route_rank,
       end_cell, trips, trips / sum(trips) OVER (PARTITION BY start_cell) AS share
FROM $route_counts_cell
QUALIFY route_rank <= 10
