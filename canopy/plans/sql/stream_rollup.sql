SELECT time_bucket(INTERVAL 1 HOUR, CAST(timestamp AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, CAST(timestamp AS TIMESTAMP)) + INTERVAL 1 HOUR AS window_end,
       farm_id, rack_id, species_variety,
       AVG(air_temp_internal) AS avg_temp, MIN(air_temp_internal) AS min_temp, MAX(air_temp_internal) AS max_temp,
       AVG(air_humidity) AS avg_humidity, AVG(fresh_biomass_est) AS avg_biomass,
       SUM(light_intensity_ppfd) AS sum_ppfd, COUNT(*) AS readings
FROM telemetry_wide WHERE data_integrity_flag = 0
GROUP BY ALL
