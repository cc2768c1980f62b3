WITH counts AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS half_hour_start, start_cell, end_cell, count(*) AS n
    FROM $trips_with_cells
    GROUP BY ALL),
gains AS (
    SELECT a.*, coalesce(b.n, 0) AS previous_trips, a.n - previous_trips AS gain
    FROM counts a
    LEFT JOIN counts b ON a.start_cell = b.start_cell AND a.end_cell = b.end_cell
                      AND a.half_hour_start = b.half_hour_start + INTERVAL 30 MINUTE)
SELECT half_hour_start,
       row_number() OVER (PARTITION BY half_hour_start ORDER BY gain DESC, start_cell, end_cell)::int AS gain_rank,
       start_cell, end_cell, n AS trips, previous_trips, gain
FROM gains
WHERE gain > 0
QUALIFY gain_rank <= 10
