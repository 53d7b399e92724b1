WITH a AS (SELECT batch_id, arg_max(fresh_biomass_est, (timestamp, lineage_uuid)) AS actual
           FROM telemetry_wide GROUP BY batch_id),
p AS (SELECT y.predicted_yield_g AS p, a.actual FROM yield_predictions y JOIN a USING (batch_id)
      WHERE a.actual IS NOT NULL),
s AS (SELECT COUNT(*) AS pairs, AVG(abs(p - actual)) AS mae, sqrt(AVG((p - actual) * (p - actual))) AS rmse,
             100 * AVG(CASE WHEN actual <> 0 THEN abs(p - actual) / abs(actual) END) AS mape,
             SUM((p - actual) * (p - actual)) AS ss_res, VAR_POP(actual) * COUNT(*) AS ss_tot,
             100 * AVG(CASE WHEN abs(p - actual) <= 0.15 * abs(actual) THEN 1.0 ELSE 0.0 END) AS within_15_pct
      FROM p)
SELECT pairs, mae, rmse, mape, CASE WHEN ss_tot > 0 THEN 1 - ss_res / ss_tot END AS r2, within_15_pct,
       mae > 5 OR COALESCE(mape > 20, false) AS drift,
       (mae > 5 OR COALESCE(mape > 20, false)) AND pairs >= 100 AS retrain
FROM s
