-- HIGH alert when consecutive logins imply more than 900 true km/h.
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
), s AS (
  SELECT *, distance_km / (elapsed_ms / 3600000.0) AS speed FROM d
), hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'FARAWAY_LOGIN', coalesce(CAST("partition" AS VARCHAR), chr(30)),
         coalesce(CAST("offset" AS VARCHAR), chr(30)), coalesce(event_id, chr(30)), coalesce(previous_event_id, chr(30)))) AS h
  FROM s WHERE speed > 900 AND NOT isnan(speed)
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       user_id AS account_id, 'HIGH' AS severity, 'FARAWAY_LOGIN' AS alert_type, user_id,
       'Impossible travel: ' || printf('%.0f', round(distance_km)) || ' km at ' || printf('%.0f', round(speed)) || ' km/h' AS description,
       "timestamp", latitude, longitude
FROM hits
