SELECT row_number() OVER (ORDER BY n DESC, newest DESC, start_cell, end_cell)::int AS route_rank,
       start_cell, end_cell, n AS trips,
       $newest_dropoff - INTERVAL 30 MINUTE AS window_start, $newest_dropoff AS window_end
FROM (
    SELECT $pickup_cell AS start_cell, $dropoff_cell AS end_cell, count(*) AS n, max(dropoff_datetime) AS newest
    FROM $trips_in_window
    GROUP BY ALL)
QUALIFY route_rank <= 10
