WITH cur AS (
  SELECT recipe_id, growth_stage, arg_max(species_variety, version) AS species_variety,
         arg_max(target_temp_day, version) AS target_temp_day, arg_max(target_ec, version) AS target_ec,
         arg_max(target_dli, version) AS target_dli, arg_max(target_ph, version) AS target_ph, MAX(version) AS version
  FROM recipe_targets GROUP BY recipe_id, growth_stage),
changes AS (
  SELECT recipe_id, growth_stage, 24.0 AS t, 1.8 AS e, 10.0 AS d FROM cur WHERE growth_stage = 'Végétatif'
  UNION ALL SELECT 'RCP-NEW', 'Végétatif', 24.0, 1.8, 10.0)
SELECT COALESCE(cur.recipe_id, ch.recipe_id) AS recipe_id, COALESCE(cur.growth_stage, ch.growth_stage) AS growth_stage,
       COALESCE(ch.t, cur.target_temp_day) AS target_temp_day, COALESCE(ch.e, cur.target_ec) AS target_ec,
       COALESCE(ch.d, cur.target_dli) AS target_dli, cur.target_ph,
       CAST(CASE WHEN ch.recipe_id IS NOT NULL THEN COALESCE(cur.version + 1, 1) ELSE cur.version END AS INTEGER) AS version,
       CASE WHEN ch.recipe_id IS NOT NULL THEN TIMESTAMP '2026-01-31 00:00:00' END AS last_optimized
FROM cur FULL OUTER JOIN changes ch ON cur.recipe_id = ch.recipe_id AND cur.growth_stage = ch.growth_stage
