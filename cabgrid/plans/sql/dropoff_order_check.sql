SELECT source_file, count(dropoff) AS timed_lines, count(*) FILTER (dropoff < newest) AS late_lines,
       coalesce(max(date_diff('second', dropoff, newest)), 0) AS max_lag_seconds,
       min(line_id) FILTER (dropoff < newest) AS first_late_line_id
FROM (
    SELECT source_file, line_id, times[4] AS dropoff,
           max(times[4]) OVER (PARTITION BY source_file ORDER BY line_id) AS newest
    FROM $line_fields)
GROUP BY ALL
