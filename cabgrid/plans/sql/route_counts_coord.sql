SELECT pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       count(*) AS trips, max(dropoff_datetime) AS last_dropoff
FROM $trips_in_grid
GROUP BY ALL
