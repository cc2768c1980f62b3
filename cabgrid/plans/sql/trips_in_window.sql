SELECT *
FROM $trips_in_grid
WHERE least(pickup_datetime, dropoff_datetime) >= $newest_dropoff - INTERVAL 30 MINUTE
  AND greatest(pickup_datetime, dropoff_datetime) <= $newest_dropoff
