WITH marked AS (
    SELECT *, dropoff_datetime > INTERVAL 10 MINUTE + lag(dropoff_datetime) OVER (
                  PARTITION BY start_cell, end_cell ORDER BY dropoff_datetime) AS opens
    FROM $feed_with_cells)
SELECT start_cell, end_cell, min(dropoff_datetime) AS first_dropoff, max(dropoff_datetime) AS last_dropoff,
       count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY start_cell, end_cell ORDER BY dropoff_datetime) AS burst
    FROM marked)
GROUP BY start_cell, end_cell, burst
HAVING count(*) >= 2
