WITH w AS (
  SELECT location_id, date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour,
         arg_max(CASE WHEN temp_c = -999 THEN NULL ELSE temp_c END,
                 (ingestion_time, timestamp, temp_c, humidity_pct, solar_radiation_w_m2)) AS outside_temp_c,
         arg_max(humidity_pct, (ingestion_time, timestamp, temp_c, humidity_pct, solar_radiation_w_m2)) AS outside_humidity_pct,
         arg_max(solar_radiation_w_m2, (ingestion_time, timestamp, temp_c, humidity_pct, solar_radiation_w_m2)) AS solar_radiation_w_m2
  FROM weather_hourly GROUP BY ALL)
SELECT t.lineage_uuid, CAST(t.timestamp AS TIMESTAMP) AS timestamp, t.farm_id, w.outside_temp_c,
       w.outside_humidity_pct, w.solar_radiation_w_m2,
       ROUND(t.air_temp_internal - w.outside_temp_c, 2) AS temp_delta_isolation
FROM telemetry_wide t
LEFT JOIN w ON w.location_id = t.farm_id AND w.hour = date_trunc('hour', CAST(t.timestamp AS TIMESTAMP))
