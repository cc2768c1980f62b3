WITH trips AS $latest_messages
SELECT medallion, hack_license, message_id, dropoff_datetime AS last_dropoff, end_cell AS cell
FROM $trips_with_cells
QUALIFY row_number() OVER (PARTITION BY medallion ORDER BY dropoff_datetime DESC, message_id DESC) = 1
