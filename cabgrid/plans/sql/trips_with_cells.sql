SELECT *, $pickup_cell AS start_cell, $dropoff_cell AS end_cell FROM $trips_in_grid
