-- Alerts with both coordinates present and not NaN.
SELECT alert_id, account_id, severity, alert_type, user_id, description, "timestamp", latitude, longitude
FROM alert_log
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
