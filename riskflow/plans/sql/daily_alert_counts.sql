-- Alerts and distinct alert ids per UTC day and rule.
SELECT CAST(to_timestamp("timestamp" / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, alert_type,
       count(*) AS alerts, count(DISTINCT alert_id) AS distinct_alerts
FROM alert_log GROUP BY 1, 2
