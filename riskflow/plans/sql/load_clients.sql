-- One row per client entry of each exported file; absent coordinates read as 0.0.
WITH e AS (SELECT file_name, generated_at, unnest(clients) AS c FROM client_files)
SELECT file_name, generated_at, c.user_id, c.accounts, c.trusted_devices, c.home_ip,
       coalesce(c.home_latitude, 0.0) AS home_latitude, coalesce(c.home_longitude, 0.0) AS home_longitude
FROM e
