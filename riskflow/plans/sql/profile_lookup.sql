-- Auth events joined to the current profile, with whether the device is listed as trusted.
WITH latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
), prof AS (
  SELECT key AS user_id,
         coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS trusted_devices,
         json_extract_string(value, '$.homeIp') AS home_ip
  FROM latest WHERE value IS NOT NULL
)
SELECT a.event_id, a."partition", a."offset", a.user_id, a.device_id, p.trusted_devices, p.home_ip,
       CASE WHEN a.device_id IS NULL THEN NULL ELSE list_contains(p.trusted_devices, a.device_id) END AS device_trusted
FROM auth_events a JOIN prof p ON a.user_id = p.user_id
