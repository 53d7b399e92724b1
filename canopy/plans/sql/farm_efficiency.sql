WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY species_variety, growth_stage
                                              ORDER BY version DESC, recipe_id DESC) AS rn
                 FROM recipe_targets WHERE is_active = 1) WHERE rn = 1)
SELECT t.farm_id, COUNT(*) AS rows, AVG(t.air_temp_internal) AS mean_value,
       AVG(c.target_temp_day) FILTER (WHERE t.air_temp_internal IS NOT NULL) AS mean_optimal,
       AVG(t.air_temp_internal) / AVG(c.target_temp_day) FILTER (WHERE t.air_temp_internal IS NOT NULL) AS efficiency
FROM telemetry_wide t
JOIN cur c ON t.species_variety = c.species_variety AND t.growth_stage = c.growth_stage
GROUP BY t.farm_id
