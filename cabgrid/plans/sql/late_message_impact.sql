WITH counted AS (
    SELECT *, unnest([1, 5, 15, 60, NULL]) AS wait_minutes
    FROM (SELECT *, unnest($dropoff_window_starts) AS window_start FROM $feed_with_cells)
    WHERE pickup_datetime >= window_start AND pickup_datetime < window_start + INTERVAL 30 MINUTE),
ranked AS MATERIALIZED (
    SELECT window_start, wait_minutes, start_cell, end_cell,
           row_number() OVER (PARTITION BY window_start, wait_minutes
                              ORDER BY count(*) DESC, max(dropoff_datetime) DESC, start_cell, end_cell) AS place
    FROM counted
    WHERE wait_minutes IS NULL
       OR received_at BETWEEN dropoff_datetime AND dropoff_datetime + to_minutes(wait_minutes)
    GROUP BY window_start, wait_minutes, start_cell, end_cell
    QUALIFY place <= 10),
whole AS (SELECT * REPLACE (unnest([1, 5, 15, 60]) AS wait_minutes) FROM ranked WHERE wait_minutes IS NULL)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, wait_minutes, count(*) AS routes,
       count(*) FILTER (ranked.place IS NULL) AS missed_routes,
       count(*) FILTER (ranked.place <> whole.place) AS misplaced_routes
FROM whole
LEFT JOIN ranked USING (window_start, wait_minutes, start_cell, end_cell)
GROUP BY ALL
