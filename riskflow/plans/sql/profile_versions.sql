-- Every profile record with its version number and the arrival times it was current between.
SELECT key AS user_id, "partition", "offset",
       CAST(row_number() OVER w AS INTEGER) AS version,
       record_time AS valid_from, lead(record_time) OVER w AS valid_to,
       value IS NULL AS deleted,
       CAST(json_extract(value, '$.accounts') AS VARCHAR[]) AS accounts,
       CASE WHEN value IS NOT NULL THEN coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) END AS trusted_devices,
       json_extract_string(value, '$.homeIp') AS home_ip,
       CAST(json_extract(value, '$.homeLatitude') AS DOUBLE) AS home_latitude,
       CAST(json_extract(value, '$.homeLongitude') AS DOUBLE) AS home_longitude,
       lead(record_time) OVER w IS NULL AS current
FROM profile_changelog
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset")
