WITH p AS (
  SELECT data_source_type, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day,
         (COALESCE((abs(air_temp_internal - 24) / 3.5 > 3)::INT, 0) + COALESCE((abs(air_humidity - 60) / 15 > 3)::INT, 0)
          + COALESCE((abs(nutrient_solution_ec - 1.8) / 0.4 > 3)::INT, 0) + COALESCE((abs(water_ph - 6) / 0.5 > 3)::INT, 0)) = 0 AS accuracy,
         nutrient_k_potassium IS NOT NULL AND essential_oil_yield IS NOT NULL AND leaf_wetness_duration IS NOT NULL
           AND market_price_kg IS NOT NULL AND co2_level_ambient <> 0 AS completeness,
         COALESCE(abs(vapor_pressure_deficit - GREATEST(0, 0.6108 * exp(17.27 * air_temp_internal / (air_temp_internal + 237.3))
                                                          * (1 - air_humidity / 100))) <= 0.1, false) AS consistency,
         COALESCE(date_diff('day', last_calibration_date, CAST(CAST(timestamp AS TIMESTAMP) AS DATE)) BETWEEN 0 AND 365, false) AS timeliness,
         NOT (COALESCE(air_temp_internal < -10 OR air_temp_internal > 50, false)
              OR COALESCE(air_humidity < 0 OR air_humidity > 100, false)
              OR COALESCE(co2_level_ambient < 0 OR co2_level_ambient > 5000, false)
              OR COALESCE(water_ph < 0 OR water_ph > 14, false)
              OR COALESCE(growth_stage NOT IN ('Semis', 'Végétatif', 'Bouton', 'Récolte'), false)
              OR COALESCE(quality_grade_prediction NOT IN ('Premium', 'Standard', 'Rejet'), false)
              OR COALESCE(NOT regexp_full_match(position_x_y, 'X[0-9]+-Y[0-9]+'), false)
              OR farm_id IS NULL OR farm_id = '' OR rack_id IS NULL OR rack_id = ''
              OR module_id IS NULL OR module_id = '') AS validity,
         COALESCE(length(lineage_uuid) > 0, false) AND COALESCE(length(trim(sensor_hardware_id)) > 0, false) AS provenance
  FROM telemetry_wide),
g AS (
  SELECT data_source_type, day, COUNT(*) AS rows,
         100.0 * AVG(accuracy::DOUBLE) AS accuracy, 100.0 * AVG(completeness::DOUBLE) AS completeness,
         100.0 * AVG(consistency::DOUBLE) AS consistency, 100.0 * AVG(timeliness::DOUBLE) AS timeliness,
         100.0 * AVG(validity::DOUBLE) AS validity, 100.0 * AVG(provenance::DOUBLE) AS provenance
  FROM p GROUP BY ALL),
s AS (SELECT *, accuracy * 0.25 + completeness * 0.25 + consistency * 0.2 + timeliness * 0.15 + validity * 0.1
               + provenance * 0.05 AS score FROM g)
SELECT *, CASE WHEN score >= 95 THEN 'PASS' WHEN score < 90 THEN 'ESCALATE' ELSE 'REVIEW' END AS status FROM s
