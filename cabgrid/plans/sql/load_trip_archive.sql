SELECT * EXCLUDE (line_id), dropoff_datetime::date AS dropoff_date FROM $line_trips
