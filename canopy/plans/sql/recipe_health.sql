WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY species_variety, growth_stage
                                              ORDER BY version DESC, recipe_id DESC) AS rn
                 FROM recipe_targets WHERE is_active = 1) WHERE rn = 1)
SELECT t.lineage_uuid, CAST(t.timestamp AS TIMESTAMP) AS timestamp, c.recipe_id,
       t.air_temp_internal - c.target_temp_day AS delta_temp, t.water_ph - c.target_ph AS delta_ph,
       100 - 2 * abs(t.air_temp_internal - c.target_temp_day) - 10 * abs(t.water_ph - c.target_ph)
           - 5 * abs(t.vapor_pressure_deficit - 1) AS recipe_health
FROM telemetry_wide t
JOIN cur c ON t.species_variety = c.species_variety AND t.growth_stage = c.growth_stage
