SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour, COUNT(*) AS alerts,
       ROUND(CAST(AVG(CAST(metadata.criticality_score AS DECIMAL(38,12))) AS DOUBLE), 3) AS avg_criticality
FROM (SELECT DISTINCT ON (alert_id) * FROM alert_events)
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 168 HOUR
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY 1
