SELECT 'grade_share' AS panel, CAST(NULL AS TIMESTAMP) AS hour, predicted_quality_grade AS label,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS value
FROM quality_grades GROUP BY predicted_quality_grade
UNION ALL
SELECT 'hourly_grades', date_trunc('hour', CAST(timestamp AS TIMESTAMP)), predicted_quality_grade, COUNT(*)
FROM quality_grades
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 24 HOUR
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY ALL
UNION ALL
SELECT 'runs_per_model', NULL, model_version, COUNT(*) FROM yield_predictions GROUP BY model_version
UNION ALL
SELECT 'yield_stability', NULL, NULL, 100 - 100 * STDDEV_POP(predicted_yield_g) / AVG(predicted_yield_g)
FROM yield_predictions WHERE predicted_yield_g > 0
UNION ALL
SELECT * FROM (
  SELECT 'recent_batches', CAST(MAX(timestamp) AS TIMESTAMP), batch_id,
         arg_max(predicted_yield_g, (timestamp, predicted_yield_g))
  FROM yield_predictions GROUP BY batch_id
  ORDER BY MAX(timestamp) DESC, batch_id LIMIT 10)
