WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY timestamp DESC, model_version DESC) AS rn
           FROM model_history),
p AS (
  SELECT c.model_name, 'rmse' AS metric, b.rmse AS baseline, c.rmse AS current FROM r c JOIN r b USING (model_name)
  WHERE c.rn = 1 AND b.rn = 2
  UNION ALL SELECT c.model_name, 'accuracy', b.accuracy, c.accuracy FROM r c JOIN r b USING (model_name)
  WHERE c.rn = 1 AND b.rn = 2
  UNION ALL SELECT c.model_name, 'r2_score', b.r2_score, c.r2_score FROM r c JOIN r b USING (model_name)
  WHERE c.rn = 1 AND b.rn = 2),
d AS (SELECT *, CASE WHEN baseline <> 0 AND current IS NOT NULL THEN abs(current - baseline) / baseline END AS change
      FROM p)
SELECT model_name, metric, baseline, current, change, change > 0.05 AS drifted,
       COALESCE(bool_or(change > 0.05) OVER (PARTITION BY model_name), false) AS retrain
FROM d
