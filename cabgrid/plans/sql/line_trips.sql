-- Each line that is not blank, as a typed trip.
SELECT line_id, texts[1] AS medallion, texts[2] AS hack_license,
       times[3] AS pickup_datetime, times[4] AS dropoff_datetime,
       try_cast(wholes[5] AS int) AS trip_time_in_secs, numbers[6] AS trip_distance,
       numbers[7] AS pickup_longitude, numbers[8] AS pickup_latitude,
       numbers[9] AS dropoff_longitude, numbers[10] AS dropoff_latitude,
       texts[11] AS payment_type, numbers[12] AS fare_amount, numbers[13] AS surcharge,
       numbers[14] AS mta_tax, numbers[15] AS tip_amount, numbers[16] AS tolls_amount,
       numbers[17] AS total_amount
FROM $line_fields
WHERE trim(line) <> ''
