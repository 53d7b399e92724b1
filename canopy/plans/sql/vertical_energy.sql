SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour, farm_id, rack_id, level_index,
       SUM(energy_footprint_hourly) AS energy, AVG(fresh_biomass_est) AS avg_biomass,
       AVG(air_temp_internal) AS avg_temp, AVG(hvac_load_pct) AS avg_hvac,
       CASE WHEN AVG(fresh_biomass_est) = 0 THEN NULL
            ELSE SUM(energy_footprint_hourly) / AVG(fresh_biomass_est) END AS energy_per_biomass
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
