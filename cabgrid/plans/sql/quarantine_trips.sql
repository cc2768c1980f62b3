SELECT *,
       concat_ws(',',
                 if(pickup_datetime <> dropoff_datetime, NULL, 'time'),
                 if(trip_distance > 0, NULL, 'distance'),
                 if(total_amount > 0, NULL, 'total'),
                 if(pickup_longitude <> dropoff_longitude, NULL, 'longitude'),
                 if(pickup_latitude <> dropoff_latitude, NULL, 'latitude'),
                 if(0 NOT IN (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude), NULL, 'zero'),
                 if($is_on_grid, NULL, 'grid')) AS reasons
FROM trips
WHERE reasons <> ''
