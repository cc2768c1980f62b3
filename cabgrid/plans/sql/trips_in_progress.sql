WITH spans AS (
    SELECT date_trunc('minute', pickup_datetime) AS since, date_trunc('minute', dropoff_datetime) AS until
    FROM $trips_in_grid
    WHERE pickup_datetime < dropoff_datetime)
SELECT minute_start,
       count(*) FILTER (since = minute_start) AS started,
       count(*) FILTER (until = minute_start) AS ended,
       count(*) FILTER (until > minute_start) AS in_progress
FROM (SELECT since AS minute_start FROM spans UNION SELECT until FROM spans)
JOIN spans ON minute_start BETWEEN since AND until
GROUP BY minute_start
