SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour,
       COUNT(*) FILTER (WHERE predicted_quality_grade = 'PREMIUM') AS premium,
       COUNT(*) FILTER (WHERE predicted_quality_grade = 'STANDARD') AS standard,
       COUNT(*) FILTER (WHERE predicted_quality_grade = 'REJECT') AS reject,
       COUNT(*) AS total,
       ROUND(100.0 * COUNT(*) FILTER (WHERE predicted_quality_grade = 'PREMIUM') / COUNT(*), 2) AS premium_pct,
       AVG(confidence) AS avg_confidence
FROM quality_grades
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 24 HOUR
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY 1
