SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS bucket, CAST(NULL AS VARCHAR) AS series,
       AVG(air_temp_internal) AS avg_temp, AVG(air_humidity) AS avg_humidity,
       AVG(light_intensity_ppfd) AS avg_ppfd, AVG(co2_level_ambient) AS avg_co2, COUNT(*) AS readings
FROM telemetry_wide GROUP BY 1
