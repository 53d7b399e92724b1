SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp, v AS violations, len(v) = 0 AS valid
FROM (SELECT *, list_filter([
        CASE WHEN air_temp_internal < -10 OR air_temp_internal > 50 THEN 'air_temp_internal' END,
        CASE WHEN air_humidity < 0 OR air_humidity > 100 THEN 'air_humidity' END,
        CASE WHEN co2_level_ambient < 0 OR co2_level_ambient > 5000 THEN 'co2_level_ambient' END,
        CASE WHEN water_ph < 0 OR water_ph > 14 THEN 'water_ph' END,
        CASE WHEN growth_stage NOT IN ('Semis', 'Végétatif', 'Bouton', 'Récolte') THEN 'growth_stage' END,
        CASE WHEN quality_grade_prediction NOT IN ('Premium', 'Standard', 'Rejet') THEN 'quality_grade_prediction' END,
        CASE WHEN NOT regexp_full_match(position_x_y, 'X[0-9]+-Y[0-9]+') THEN 'position_x_y' END,
        CASE WHEN farm_id IS NULL OR farm_id = '' THEN 'farm_id' END,
        CASE WHEN rack_id IS NULL OR rack_id = '' THEN 'rack_id' END,
        CASE WHEN module_id IS NULL OR module_id = '' THEN 'module_id' END], lambda x: x IS NOT NULL) AS v
      FROM telemetry_wide)
