SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY trips DESC, newest DESC, start_cell, end_cell)::int AS route_rank,
       start_cell, end_cell, trips
FROM $window_route_totals
QUALIFY route_rank <= 10
