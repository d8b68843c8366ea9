-- Distance, elapsed time and speed between consecutive logins (ordered by timestamp, offset).
WITH l AS (
  SELECT *, lag(event_id) OVER w AS previous_event_id, lag("timestamp") OVER w AS previous_timestamp,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM auth_events WHERE event_type = 'login'
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", "offset")
), legs AS (
  SELECT *, "timestamp" - previous_timestamp AS elapsed_ms,
         pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2) AS hav
  FROM l
  WHERE previous_timestamp IS NOT NULL AND "timestamp" - previous_timestamp > 0
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL
), d AS (
  SELECT *, 2 * atan2(sqrt(least(greatest(hav, 0), 1)), sqrt(1 - least(greatest(hav, 0), 1))) * 6371000.0 / 1000.0 AS distance_km
  FROM legs
)
SELECT user_id, event_id, previous_event_id, "timestamp", elapsed_ms, distance_km,
       distance_km / (elapsed_ms / 3600000.0) AS speed_kmh, distance_km / (elapsed_ms / 3600.0) AS legacy_speed
FROM d
