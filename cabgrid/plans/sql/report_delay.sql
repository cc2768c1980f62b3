SELECT run_id, clock_time, $run_delay AS delay_in_sec, newest_dropoff,
       epoch(clock_time - newest_dropoff) AS data_age_seconds
FROM (
    SELECT *, (SELECT max(dropoff_datetime) FROM $trips_in_grid WHERE dropoff_datetime <= clock_time)
              AS newest_dropoff
    FROM report_runs)
