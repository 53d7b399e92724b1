SELECT batch_id,
       AVG(predicted_yield_kg_m2) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 DAY) AS mean_1d,
       AVG(predicted_yield_kg_m2) AS mean_7d,
       AVG(predicted_yield_kg_m2) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 DAY)
         < 0.9 * AVG(predicted_yield_kg_m2) AS declining
FROM telemetry_wide
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 7 DAY
  AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY batch_id
HAVING COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 DAY) > 0
