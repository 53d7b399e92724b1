WITH w AS (SELECT * FROM telemetry_wide WHERE timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'),
b AS (SELECT batch_id, farm_id, species_variety, expected_harvest_date,
             row_number() OVER (PARTITION BY batch_id ORDER BY timestamp DESC, lineage_uuid DESC) AS k FROM w),
m AS (SELECT batch_id, 20 * COUNT(DISTINCT module_id) AS plants FROM w GROUP BY batch_id),
y AS (SELECT batch_id, predicted_yield_g AS g,
             row_number() OVER (PARTITION BY batch_id ORDER BY timestamp DESC, predicted_yield_g DESC) AS k
      FROM yield_predictions WHERE predicted_yield_g > 0 AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'),
q AS (SELECT batch_id, AVG(CASE WHEN predicted_quality_grade = 'PREMIUM' THEN 1.0 ELSE 0.0 END) AS premium
      FROM quality_grades WHERE timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00' GROUP BY batch_id),
plan AS (
  SELECT CAST(date_trunc('week', b.expected_harvest_date) AS DATE) AS week, b.farm_id, b.species_variety, COUNT(*) AS batches,
         CAST(SUM(m.plants) AS BIGINT) AS plants, COUNT(*) FILTER (y.g IS NULL) AS unpredicted, COUNT(*) FILTER (q.premium IS NULL) AS ungraded,
         coalesce(SUM(m.plants * y.g / 1000), 0) AS expected_kg, coalesce(SUM(m.plants * y.g / 1000 * q.premium), 0) AS premium_kg
  FROM b JOIN m ON m.batch_id = b.batch_id LEFT JOIN y ON y.batch_id = b.batch_id AND y.k = 1 LEFT JOIN q ON q.batch_id = b.batch_id
  WHERE b.k = 1 GROUP BY ALL)
SELECT p.*, coalesce(o.expected_kg, 0) AS previous_kg
FROM plan p LEFT JOIN plan o ON o.farm_id = p.farm_id AND o.species_variety = p.species_variety AND o.week = p.week - 7
