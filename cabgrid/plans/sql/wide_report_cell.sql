SELECT $newest_dropoff - INTERVAL 30 MINUTE AS pickup_datetime, $newest_dropoff AS dropoff_datetime,
       starts[1] AS start_cell_id_1, ends[1] AS end_cell_id_1,
       starts[2] AS start_cell_id_2, ends[2] AS end_cell_id_2,
       starts[3] AS start_cell_id_3, ends[3] AS end_cell_id_3,
       starts[4] AS start_cell_id_4, ends[4] AS end_cell_id_4,
       starts[5] AS start_cell_id_5, ends[5] AS end_cell_id_5,
       starts[6] AS start_cell_id_6, ends[6] AS end_cell_id_6,
       starts[7] AS start_cell_id_7, ends[7] AS end_cell_id_7,
       starts[8] AS start_cell_id_8, ends[8] AS end_cell_id_8,
       starts[9] AS start_cell_id_9, ends[9] AS end_cell_id_9,
       starts[10] AS start_cell_id_10, ends[10] AS end_cell_id_10
FROM (
    SELECT list(start_cell ORDER BY route_rank) AS starts, list(end_cell ORDER BY route_rank) AS ends
    FROM $top_routes_cell)
