-- Client files merged with the changelog: the newest listing per user, overridden (or deleted) by the changelog.
WITH e AS (
  SELECT file_name, CAST(generated_at AS TIMESTAMPTZ) AS gen, UNNEST(clients) AS c, generate_subscripts(clients, 1) AS entry
  FROM client_files
), base AS (
  SELECT c.user_id, c.accounts, c.trusted_devices, c.home_ip,
         coalesce(c.home_latitude, 0.0) AS home_latitude, coalesce(c.home_longitude, 0.0) AS home_longitude
  FROM e QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY gen DESC, file_name DESC, entry DESC) = 1
), latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
)
SELECT key AS user_id,
       CAST(json_extract(value, '$.accounts') AS VARCHAR[]) AS accounts,
       coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS trusted_devices,
       json_extract_string(value, '$.homeIp') AS home_ip,
       CAST(json_extract(value, '$.homeLatitude') AS DOUBLE) AS home_latitude,
       CAST(json_extract(value, '$.homeLongitude') AS DOUBLE) AS home_longitude,
       'changelog' AS source
FROM latest WHERE value IS NOT NULL
UNION ALL
SELECT *, 'file' AS source FROM base WHERE user_id NOT IN (SELECT key FROM latest)
