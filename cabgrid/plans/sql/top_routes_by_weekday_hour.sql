SELECT weekday, hour_of_day,
       row_number() OVER (PARTITION BY weekday, hour_of_day
                          ORDER BY n DESC, newest DESC, start_cell, end_cell)::int AS route_rank,
       start_cell, end_cell, n AS trips, n / sum(n) OVER (PARTITION BY weekday, hour_of_day) AS share
FROM (
    SELECT isodow(pickup_datetime)::int AS weekday, hour(pickup_datetime)::int AS hour_of_day,
           start_cell, end_cell, count(*) AS n, max(dropoff_datetime) AS newest
    FROM $trips_with_cells
    GROUP BY ALL)
QUALIFY route_rank <= 10
