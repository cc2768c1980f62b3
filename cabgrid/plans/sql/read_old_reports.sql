SELECT report_id, f[1]::timestamp AS pickup_datetime, f[2]::timestamp AS dropoff_datetime,
       f[3] AS start_cell_id_1, f[4] AS end_cell_id_1,
       f[5] AS start_cell_id_2, f[6] AS end_cell_id_2,
       f[7] AS start_cell_id_3, f[8] AS end_cell_id_3,
       f[9] AS start_cell_id_4, f[10] AS end_cell_id_4,
       f[11] AS start_cell_id_5, f[12] AS end_cell_id_5,
       f[13] AS start_cell_id_6, f[14] AS end_cell_id_6,
       f[15] AS start_cell_id_7, f[16] AS end_cell_id_7,
       f[17] AS start_cell_id_8, f[18] AS end_cell_id_8,
       f[19] AS start_cell_id_9, f[20] AS end_cell_id_9,
       f[21] AS start_cell_id_10, f[22] AS end_cell_id_10,
       f[23]::bigint AS delay_in_sec
FROM $old_report_fields
