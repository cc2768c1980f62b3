-- Expression: the starts of the three sliding windows that hold the dropoff.
list_transform([0, 10, 20], lambda m: time_bucket(INTERVAL 10 MINUTE, dropoff_datetime) - to_minutes(m))
