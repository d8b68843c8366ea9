-- One row per alert id.
SELECT DISTINCT ON (alert_id) alert_id, account_id, severity, alert_type, user_id, description, "timestamp", latitude, longitude
FROM alert_log
