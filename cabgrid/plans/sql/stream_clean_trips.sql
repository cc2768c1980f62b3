SELECT *, $pickup_cell AS start_cell, $dropoff_cell AS end_cell
FROM $line_trips
WHERE $is_valid AND $is_on_grid
