-- Expression: the end of the latest report's window.
SELECT max(dropoff_datetime) FROM $trips_in_grid
