SELECT dropoff_datetime::date AS dropoff_date, count(*) AS trips,
       count(*) FILTER (NOT complete) AS missing,
       count(*) FILTER (complete AND NOT $is_valid) AS invalid,
       count(*) FILTER ($is_valid AND NOT $is_on_grid) AS off_grid,
       count(*) FILTER ($is_valid AND $is_on_grid) AS kept,
       kept / count(*) AS kept_share
FROM (
    SELECT *, (epoch(pickup_datetime) + epoch(dropoff_datetime) + trip_distance + total_amount + pickup_longitude
               + pickup_latitude + dropoff_longitude + dropoff_latitude) IS NOT NULL AS complete
    FROM trips)
GROUP BY dropoff_date
