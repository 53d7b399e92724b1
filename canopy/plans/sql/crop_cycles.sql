SELECT species_variety, spectral_recipe_id, batch_id,
       CAST(date_diff('day', CAST(CAST(MIN(timestamp) AS TIMESTAMP) AS DATE),
                      CAST(CAST(MAX(timestamp) AS TIMESTAMP) AS DATE)) AS INTEGER) AS days,
       MAX(fresh_biomass_est) AS max_biomass,
       CASE WHEN date_diff('day', CAST(CAST(MIN(timestamp) AS TIMESTAMP) AS DATE),
                           CAST(CAST(MAX(timestamp) AS TIMESTAMP) AS DATE)) = 0 THEN NULL
            ELSE AVG(fresh_biomass_est) / date_diff('day', CAST(CAST(MIN(timestamp) AS TIMESTAMP) AS DATE),
                                                    CAST(CAST(MAX(timestamp) AS TIMESTAMP) AS DATE)) END AS growth_rate,
       SUM(light_dli_accumulated) AS total_dli, SUM(energy_footprint_hourly) AS total_energy,
       CASE WHEN SUM(energy_footprint_hourly) = 0 THEN NULL
            ELSE MAX(fresh_biomass_est) / SUM(energy_footprint_hourly) END AS efficiency,
       AVG(essential_oil_yield) AS avg_oil,
       arg_max(quality_grade_prediction, (timestamp, lineage_uuid)) AS final_grade
FROM telemetry_wide WHERE data_integrity_flag = 0
GROUP BY species_variety, spectral_recipe_id, batch_id
