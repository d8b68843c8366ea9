-- Each user's latest login and the one before it, by (timestamp, offset).
WITH l AS (
  SELECT user_id, event_id, "timestamp", latitude, longitude,
         lag(event_id) OVER w AS pe, lag("timestamp") OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY user_id) AS cnt
  FROM auth_events WHERE event_type = 'login'
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", "offset")
)
SELECT user_id, event_id AS current_event_id, "timestamp" AS current_timestamp, latitude AS current_latitude,
       longitude AS current_longitude, pe AS previous_event_id, pt AS previous_timestamp,
       plat AS previous_latitude, plon AS previous_longitude
FROM l WHERE rn = cnt
