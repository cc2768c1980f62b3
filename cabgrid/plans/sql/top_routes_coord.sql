SELECT row_number() OVER (ORDER BY count(*) DESC, max(dropoff_datetime) DESC, pickup_longitude,
                                   pickup_latitude, dropoff_longitude, dropoff_latitude)::int AS route_rank,
       pickup_latitude || ' ' || pickup_longitude AS start_cell,
       dropoff_latitude || ' ' || dropoff_longitude AS end_cell,
       count(*) AS trips,
       $newest_dropoff - INTERVAL 30 MINUTE AS window_start, $newest_dropoff AS window_end
FROM $trips_in_window
GROUP BY pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
QUALIFY route_rank <= 10
