-- One MEDIUM alert per auth event (any type) whose device is missing from the current trusted list.
WITH latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
), prof AS (
  SELECT key AS user_id,
         coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS trusted
  FROM latest WHERE value IS NOT NULL
), hits AS (
  SELECT a.*, sha256(concat_ws(chr(31), 'UNKNOWN_DEVICE', coalesce(CAST(a."partition" AS VARCHAR), chr(30)),
         coalesce(CAST(a."offset" AS VARCHAR), chr(30)), coalesce(a.event_id, chr(30)))) AS h
  FROM auth_events a JOIN prof p ON a.user_id = p.user_id
  WHERE a.device_id IS NOT NULL AND NOT list_contains(p.trusted, a.device_id)
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       user_id AS account_id, 'MEDIUM' AS severity, 'UNKNOWN_DEVICE' AS alert_type, user_id,
       'Login from unknown device: ' || device_id AS description, "timestamp", latitude, longitude
FROM hits
