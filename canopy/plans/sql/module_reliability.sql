WITH f AS (
  SELECT module_id,
         COALESCE(air_temp_internal < -10, false) AS t_lo, COALESCE(air_temp_internal > 50, false) AS t_hi,
         COALESCE(air_humidity < 0, false) AS h_lo, COALESCE(air_humidity > 100, false) AS h_hi,
         COALESCE(water_ph < 0, false) AS p_lo, COALESCE(water_ph > 14, false) AS p_hi,
         COALESCE(co2_level_ambient < 0, false) AS c_lo, COALESCE(co2_level_ambient > 5000, false) AS c_hi
  FROM telemetry_wide),
g AS (
  SELECT module_id, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE NOT (t_lo OR t_hi OR h_lo OR h_hi OR p_lo OR p_hi OR c_lo OR c_hi)) AS valid,
         COUNT(*) FILTER (WHERE t_lo) AS t_lo, COUNT(*) FILTER (WHERE t_hi) AS t_hi,
         COUNT(*) FILTER (WHERE h_lo) AS h_lo, COUNT(*) FILTER (WHERE h_hi) AS h_hi,
         COUNT(*) FILTER (WHERE p_lo) AS p_lo, COUNT(*) FILTER (WHERE p_hi) AS p_hi,
         COUNT(*) FILTER (WHERE c_lo) AS c_lo, COUNT(*) FILTER (WHERE c_hi) AS c_hi
  FROM f GROUP BY module_id),
r AS (SELECT *, valid / total AS reliability FROM g),
params AS (
  SELECT module_id, total, valid, reliability, 'air_temp_internal' AS parameter, t_lo AS lo, t_hi AS hi FROM r
  UNION ALL SELECT module_id, total, valid, reliability, 'air_humidity', h_lo, h_hi FROM r
  UNION ALL SELECT module_id, total, valid, reliability, 'water_ph', p_lo, p_hi FROM r
  UNION ALL SELECT module_id, total, valid, reliability, 'co2_level_ambient', c_lo, c_hi FROM r)
SELECT module_id, total, valid, reliability, parameter,
       CASE WHEN lo > hi THEN 1.05 WHEN hi > lo THEN 0.95 ELSE 0.98 END AS factor
FROM params WHERE reliability < 0.7 AND lo + hi >= 3
UNION ALL
SELECT module_id, total, valid, reliability, NULL, NULL FROM r WHERE reliability >= 0.7
