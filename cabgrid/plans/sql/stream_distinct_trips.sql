SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM trip_feed
