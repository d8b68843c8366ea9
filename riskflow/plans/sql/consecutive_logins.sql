-- Every login with the same user's previous login by (timestamp, offset).
SELECT user_id, event_id, "timestamp", "partition", "offset",
       lag(event_id) OVER w AS previous_event_id, lag("timestamp") OVER w AS previous_timestamp,
       lag(latitude) OVER w AS previous_latitude, lag(longitude) OVER w AS previous_longitude
FROM auth_events WHERE event_type = 'login'
WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", "offset")
