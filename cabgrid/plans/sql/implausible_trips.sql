SELECT medallion, hack_license, pickup_datetime, dropoff_datetime, trip_distance,
       epoch(dropoff_datetime - pickup_datetime) AS seconds,
       2 * 3958.8 * asin(sqrt(
           sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)) AS straight_miles,
       concat_ws(',',
                 if(seconds < 0, 'backwards', NULL),
                 if(seconds > 10800, 'too_long', NULL),
                 if(abs(trip_time_in_secs - seconds) > 60, 'meter_time', NULL),
                 -- Parquet's statistics leave NaN out, and by them DuckDB would take isnan() for false.
                 if(seconds > 0 AND trip_distance * 36 > seconds AND trip_distance::varchar NOT LIKE '%nan',
                    'too_fast', NULL),
                 if(trip_distance < straight_miles / 2, 'too_short', NULL)) AS flags
FROM $trips_in_grid
WHERE flags <> ''
