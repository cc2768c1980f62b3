WITH trips AS (
    SELECT * FROM trip_feed WHERE received_at BETWEEN dropoff_datetime AND dropoff_datetime + INTERVAL 5 MINUTE)
SELECT * FROM $sliding_top_routes WHERE window_end + INTERVAL 5 MINUTE <= $newest_dropoff
