SELECT zone, batch_id,
       arg_max(predicted_yield_g, (timestamp, predicted_yield_g, confidence_score)) AS last_yield,
       arg_max(confidence_score, (timestamp, predicted_yield_g, confidence_score)) AS last_confidence,
       COUNT(*) AS predictions
FROM yield_predictions
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 7 DAY
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY zone, batch_id
