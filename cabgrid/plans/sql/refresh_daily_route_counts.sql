SELECT dropoff_datetime::date AS dropoff_date, $pickup_cell AS start_cell, $dropoff_cell AS end_cell,
       count(*) FILTER (side = 1) AS trips, sum(side)::bigint AS change
FROM (SELECT *, -1 AS side FROM trips UNION ALL SELECT * EXCLUDE (message_id), 1 FROM $merge_trip_feed)
WHERE $is_valid AND $is_on_grid
GROUP BY ALL
