SELECT medallion, hack_license, pickup_datetime, t.dropoff_datetime, message_id,
       concat_ws(',',
                 if(t.dropoff_datetime IS DISTINCT FROM m.dropoff_datetime, 'dropoff_datetime', NULL),
                 if(t.trip_time_in_secs IS DISTINCT FROM m.trip_time_in_secs, 'trip_time_in_secs', NULL),
                 if(t.trip_distance IS DISTINCT FROM m.trip_distance, 'trip_distance', NULL),
                 if(t.pickup_longitude IS DISTINCT FROM m.pickup_longitude, 'pickup_longitude', NULL),
                 if(t.pickup_latitude IS DISTINCT FROM m.pickup_latitude, 'pickup_latitude', NULL),
                 if(t.dropoff_longitude IS DISTINCT FROM m.dropoff_longitude, 'dropoff_longitude', NULL),
                 if(t.dropoff_latitude IS DISTINCT FROM m.dropoff_latitude, 'dropoff_latitude', NULL),
                 if(t.payment_type IS DISTINCT FROM m.payment_type, 'payment_type', NULL),
                 if(t.fare_amount IS DISTINCT FROM m.fare_amount, 'fare_amount', NULL),
                 if(t.surcharge IS DISTINCT FROM m.surcharge, 'surcharge', NULL),
                 if(t.mta_tax IS DISTINCT FROM m.mta_tax, 'mta_tax', NULL),
                 if(t.tip_amount IS DISTINCT FROM m.tip_amount, 'tip_amount', NULL),
                 if(t.tolls_amount IS DISTINCT FROM m.tolls_amount, 'tolls_amount', NULL),
                 if(t.total_amount IS DISTINCT FROM m.total_amount, 'total_amount', NULL))
       AS changed_columns
FROM trips t
JOIN $latest_messages m USING (medallion, hack_license, pickup_datetime)
WHERE changed_columns <> ''
