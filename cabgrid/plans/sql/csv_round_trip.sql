SELECT * FROM $export_grid_trips_job
