SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour,
       AVG(air_temp_internal) FILTER (WHERE air_temp_internal > 0) AS inside_temp,
       AVG(ext_temp_nasa) FILTER (WHERE ext_temp_nasa > 0) AS outside_temp,
       AVG(air_humidity) FILTER (WHERE air_humidity > 0) AS inside_humidity,
       AVG(ext_humidity_nasa) FILTER (WHERE ext_humidity_nasa > 0) AS outside_humidity,
       AVG(light_intensity_ppfd) FILTER (WHERE light_intensity_ppfd > 0) AS inside_light,
       AVG(ext_solar_radiation) FILTER (WHERE ext_solar_radiation > 0) AS outside_light,
       AVG(air_temp_internal) FILTER (WHERE air_temp_internal > 0)
         - AVG(ext_temp_nasa) FILTER (WHERE ext_temp_nasa > 0) AS temp_difference
FROM telemetry_wide
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 168 HOUR
  AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY 1
