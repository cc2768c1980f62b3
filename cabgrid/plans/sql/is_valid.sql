-- Condition: the trip satisfies every validity rule.
pickup_datetime <> dropoff_datetime
AND trip_distance > 0
AND total_amount > 0
AND pickup_longitude <> dropoff_longitude
AND pickup_latitude <> dropoff_latitude
AND 0 NOT IN (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
