-- Current profile per key: the highest (partition, offset) record, dropped when its value is null.
WITH latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
)
SELECT key AS user_id,
       CAST(json_extract(value, '$.accounts') AS VARCHAR[]) AS accounts,
       coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS trusted_devices,
       json_extract_string(value, '$.homeIp') AS home_ip,
       CAST(json_extract(value, '$.homeLatitude') AS DOUBLE) AS home_latitude,
       CAST(json_extract(value, '$.homeLongitude') AS DOUBLE) AS home_longitude,
       "offset", record_time
FROM latest WHERE value IS NOT NULL
