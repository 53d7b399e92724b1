WITH g AS (
  SELECT date_trunc('minute', CAST(timestamp AS TIMESTAMP)) AS minute, species_variety, farm_id,
         COUNT(DISTINCT module_id) AS modules, COUNT(DISTINCT rack_id) AS racks, AVG(health_score) AS avg_health
  FROM telemetry_wide
  WHERE data_integrity_flag = 0
    AND timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 HOUR
    AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
  GROUP BY ALL)
SELECT minute, species_variety, farm_id, modules, modules * 20 AS plants, racks, avg_health,
       CAST((SELECT COUNT(DISTINCT species_variety) FROM g g2 WHERE g2.farm_id = g.farm_id) AS INTEGER) AS varieties_in_farm
FROM g
