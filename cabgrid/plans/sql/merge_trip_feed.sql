WITH winners AS $latest_messages
SELECT * EXCLUDE (message_id, received_at), message_id FROM winners
UNION ALL
SELECT *, NULL FROM trips ANTI JOIN winners USING (medallion, hack_license, pickup_datetime)
