WITH lenders AS MATERIALIZED $trips_in_grid,
borrowing AS (
    SELECT *,
           (SELECT min([l.dropoff_longitude, l.dropoff_latitude]) FROM lenders AS l
            WHERE (coalesce(t.pickup_longitude, 0) IN (0, 'NaN') OR coalesce(t.pickup_latitude, 0) IN (0, 'NaN'))
              AND l.medallion = t.medallion AND l.hack_license = t.hack_license
              AND l.dropoff_datetime BETWEEN t.pickup_datetime - INTERVAL 600 SECONDS AND t.pickup_datetime
            GROUP BY l.dropoff_datetime ORDER BY l.dropoff_datetime DESC LIMIT 1) AS pickup,
           (SELECT min([l.pickup_longitude, l.pickup_latitude]) FROM lenders AS l
            WHERE (coalesce(t.dropoff_longitude, 0) IN (0, 'NaN') OR coalesce(t.dropoff_latitude, 0) IN (0, 'NaN'))
              AND l.medallion = t.medallion AND l.hack_license = t.hack_license
              AND l.pickup_datetime BETWEEN t.dropoff_datetime AND t.dropoff_datetime + INTERVAL 600 SECONDS
            GROUP BY l.pickup_datetime ORDER BY l.pickup_datetime LIMIT 1) AS dropoff
    FROM (SELECT * FROM trips WHERE ($is_valid AND $is_on_grid) IS NOT TRUE) AS t),
mended AS (
    SELECT * EXCLUDE (pickup, dropoff) REPLACE (
               coalesce(pickup[1], pickup_longitude) AS pickup_longitude,
               coalesce(pickup[2], pickup_latitude) AS pickup_latitude,
               coalesce(dropoff[1], dropoff_longitude) AS dropoff_longitude,
               coalesce(dropoff[2], dropoff_latitude) AS dropoff_latitude),
           CASE WHEN dropoff IS NULL THEN 'pickup' WHEN pickup IS NULL THEN 'dropoff' ELSE 'both' END AS filled
    FROM borrowing)
SELECT * FROM mended WHERE $is_valid AND $is_on_grid
UNION ALL
SELECT *, 'none' FROM lenders
