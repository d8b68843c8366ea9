-- Feed entries: UTC clock time and the user / account line.
WITH p AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN 'user: ' || user_id END AS up,
         CASE WHEN account_id IS NOT NULL AND account_id <> '' AND account_id IS DISTINCT FROM user_id
              THEN 'account: ' || account_id END AS ap,
         (("timestamp" // 1000) % 86400 + 86400) % 86400 AS s
  FROM alert_log
)
SELECT alert_id, severity, alert_type, description, "timestamp",
       printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) AS time_text,
       nullif(concat_ws(' · ', up, ap), '') AS meta
FROM p
