SELECT farm_id || '/' || upper(trim(zone_id)) AS zone, AVG(air_temp_internal) AS avg_temp,
       AVG(light_intensity_ppfd) AS avg_ppfd, AVG(air_humidity) AS avg_humidity,
       AVG(co2_level_ambient) AS avg_co2, STDDEV_POP(air_temp_internal) AS std_temp,
       COUNT(*) AS readings, CAST(MIN(timestamp) AS TIMESTAMP) AS first_ts,
       CAST(MAX(timestamp) AS TIMESTAMP) AS last_ts
FROM telemetry_wide
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 24 HOUR
  AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY 1
