WITH kept AS MATERIALIZED $trips_with_cells,
runs AS (
    SELECT *, if(live_flag = 'Y', clock_time,
                 (SELECT max(dropoff_datetime) FROM kept WHERE dropoff_datetime <= clock_time)) AS window_end
    FROM report_runs),
counts AS (
    SELECT run_id, start_cell, end_cell, count(*) AS n, max(dropoff_datetime) AS newest
    FROM runs
    JOIN kept ON pickup_datetime BETWEEN window_end - INTERVAL 30 MINUTE AND window_end
             AND dropoff_datetime BETWEEN window_end - INTERVAL 30 MINUTE AND window_end
    GROUP BY ALL),
lists AS (
    SELECT run_id,
           list(start_cell ORDER BY n DESC, newest DESC, start_cell, end_cell) AS starts,
           list(end_cell ORDER BY n DESC, newest DESC, start_cell, end_cell) AS ends
    FROM counts
    GROUP BY ALL)
SELECT run_id, window_end - INTERVAL 30 MINUTE AS pickup_datetime, window_end AS dropoff_datetime,
       starts[1] AS start_cell_id_1, ends[1] AS end_cell_id_1,
       starts[2] AS start_cell_id_2, ends[2] AS end_cell_id_2,
       starts[3] AS start_cell_id_3, ends[3] AS end_cell_id_3,
       starts[4] AS start_cell_id_4, ends[4] AS end_cell_id_4,
       starts[5] AS start_cell_id_5, ends[5] AS end_cell_id_5,
       starts[6] AS start_cell_id_6, ends[6] AS end_cell_id_6,
       starts[7] AS start_cell_id_7, ends[7] AS end_cell_id_7,
       starts[8] AS start_cell_id_8, ends[8] AS end_cell_id_8,
       starts[9] AS start_cell_id_9, ends[9] AS end_cell_id_9,
       starts[10] AS start_cell_id_10, ends[10] AS end_cell_id_10,
       $run_delay AS delay_in_sec
FROM runs
LEFT JOIN lists USING (run_id)
