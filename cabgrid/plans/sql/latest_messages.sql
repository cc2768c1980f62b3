-- The last message about each trip.
SELECT *
FROM trip_feed
WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND pickup_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY medallion, hack_license, pickup_datetime
                           ORDER BY received_at DESC, message_id DESC) = 1
