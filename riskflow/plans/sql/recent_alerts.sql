-- The 20 newest alerts, ranked from 1.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, alert_id ASC NULLS LAST) AS INTEGER) AS rank,
         alert_id, account_id, severity, alert_type, user_id, description, "timestamp", latitude, longitude
  FROM alert_log
) WHERE rank <= 20
