WITH w AS (
  SELECT sensor_hardware_id, timestamp, lineage_uuid, air_temp_internal AS x,
         AVG(air_temp_internal) OVER f AS m, STDDEV_POP(air_temp_internal) OVER f AS sd,
         COUNT(air_temp_internal) OVER f AS n
  FROM telemetry_wide
  WINDOW f AS (PARTITION BY sensor_hardware_id ORDER BY timestamp, lineage_uuid
               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT sensor_hardware_id, CAST(timestamp AS TIMESTAMP) AS timestamp, lineage_uuid,
       CASE WHEN n >= 1 THEN m END AS rolling_mean, CASE WHEN n >= 1 THEN sd END AS rolling_sd,
       CASE WHEN n >= 2 AND sd <> 0 THEN (x - m) / sd END AS z,
       COALESCE(abs(CASE WHEN n >= 2 AND sd <> 0 THEN (x - m) / sd END) > 3, false) AS outlier
FROM w
