SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, count(*) - count(delay) AS untimed,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 300) AS late,
       quantile_disc(delay, 0.5) AS median_lag, quantile_disc(delay, 0.99) AS p99_lag, max(delay) AS max_lag
FROM (SELECT *, epoch(received_at - dropoff_datetime) AS delay FROM trip_feed)
GROUP BY ALL
