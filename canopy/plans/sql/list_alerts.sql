WITH docs AS (SELECT DISTINCT ON (alert_id) * FROM alert_events),
m AS (SELECT alert_id, CAST(timestamp AS TIMESTAMP) AS timestamp, module_id, severity, resolved,
             metadata.alert_type AS alert_type FROM docs)
SELECT alert_id, timestamp, module_id, severity, resolved, alert_type, (SELECT COUNT(*) FROM m) AS total
FROM m ORDER BY timestamp DESC, alert_id DESC LIMIT 50
