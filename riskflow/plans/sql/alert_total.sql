-- Alerts since the beginning (no reset time).
SELECT count(*) AS total FROM alert_log
