WITH kept AS $trips_with_cells,
hours AS (
    SELECT cell, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT start_cell AS cell, pickup_datetime AS moment, true AS is_pickup FROM kept
        UNION ALL SELECT end_cell, dropoff_datetime, false FROM kept)
    GROUP BY ALL)
SELECT *, dropoffs - pickups AS net,
       (sum(dropoffs - pickups) OVER (PARTITION BY cell ORDER BY hour_start))::bigint AS running_net
FROM hours
