SELECT model_name, model_version AS last_version, accuracy, r2_score, rmse, total_samples, runs
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY timestamp DESC, model_version DESC) AS rn,
             CAST(SUM(training_samples) OVER (PARTITION BY model_name) AS BIGINT) AS total_samples,
             COUNT(*) OVER (PARTITION BY model_name) AS runs
      FROM model_history)
WHERE rn = 1
