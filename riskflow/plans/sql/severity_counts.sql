-- Alerts per dashboard severity, zeros included.
SELECT s.severity, count(a.severity) AS alerts
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) s(severity)
LEFT JOIN alert_log a ON a.severity = s.severity
GROUP BY s.severity
