WITH docs AS (SELECT DISTINCT ON (alert_id) * FROM alert_events),
u AS (SELECT metadata.alert_type AS alert_type, farm_id, lower(trim(severity)) AS severity, timestamp
      FROM docs
      WHERE severity IS NOT NULL AND metadata.alert_type IS NOT NULL AND NOT COALESCE(resolved, false)),
g AS (SELECT alert_type, farm_id, severity, CAST(MIN(timestamp) AS TIMESTAMP) AS first_ts,
             CAST(MAX(timestamp) AS TIMESTAMP) AS last_ts, COUNT(*) AS alerts
      FROM u GROUP BY ALL)
SELECT alert_type, farm_id, severity, first_ts, last_ts, alerts,
       CASE alert_type WHEN 'LEAK' THEN 'safety' WHEN 'SENSOR_OFFLINE' THEN 'device' ELSE 'climate' END AS route,
       severity = 'critical' AS oncall
FROM g
WHERE NOT (severity = 'warning' AND EXISTS (
  SELECT 1 FROM g c WHERE c.severity = 'critical' AND c.alert_type = g.alert_type AND c.farm_id = g.farm_id))
