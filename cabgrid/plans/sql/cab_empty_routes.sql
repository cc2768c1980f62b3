SELECT from_cell, to_cell, count(*) AS legs, avg(gap) AS mean_gap_seconds
FROM (
    SELECT lag(end_cell) OVER cab AS from_cell, start_cell AS to_cell,
           epoch(pickup_datetime - lag(dropoff_datetime) OVER cab) AS gap
    FROM $trips_with_cells
    WHERE medallion IS NOT NULL AND pickup_datetime < dropoff_datetime
    WINDOW cab AS (PARTITION BY medallion ORDER BY pickup_datetime, dropoff_datetime, start_cell, end_cell))
WHERE gap BETWEEN 0 AND 1800
GROUP BY ALL
