SELECT COUNT(*) AS readings, ROUND(CAST(AVG(CAST(air_temp_internal AS DECIMAL(38,12))) AS DOUBLE), 2) AS avg_temp,
       ROUND(CAST(AVG(CAST(air_humidity AS DECIMAL(38,12))) AS DOUBLE), 2) AS avg_humidity, ROUND(CAST(AVG(CAST(health_score AS DECIMAL(38,12))) AS DOUBLE), 2) AS avg_health,
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT (farm_id, zone_id)) END AS zones,
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT (farm_id, rack_id)) END AS racks,
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT batch_id) END AS batches,
       CAST(MIN(timestamp) AS TIMESTAMP) AS first_ts, CAST(MAX(timestamp) AS TIMESTAMP) AS last_ts
FROM telemetry_wide WHERE timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
