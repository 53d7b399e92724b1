WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY farm_id, parcel_id, rack_id, level_index, module_id, timestamp
                               ORDER BY lineage_uuid DESC) AS v FROM telemetry_wide),
r AS (SELECT *, CAST(timestamp AS DATE) AS day FROM versions WHERE v = 1 AND data_integrity_flag = 0),
c AS (SELECT day, farm_id, COUNT(*) AS readings, MIN(air_temp_internal) AS min_temp, AVG(air_temp_internal) AS avg_temp,
             MEDIAN(air_temp_internal) AS median_temp, MAX(air_temp_internal) AS max_temp, AVG(air_humidity) AS avg_humidity,
             AVG(vapor_pressure_deficit) AS avg_vpd, MAX(vapor_pressure_deficit) AS max_vpd, AVG(health_score) AS avg_health
      FROM r GROUP BY ALL),
h AS (SELECT day, farm_id, rack_id, module_id, hour(timestamp) AS hour, AVG(energy_footprint_hourly) AS kwh FROM r GROUP BY ALL),
e AS (SELECT day, farm_id, SUM(kwh) AS energy_kwh FROM h GROUP BY ALL),
a AS (SELECT CAST(timestamp AS DATE) AS day, farm_id,
             COUNT(*) FILTER (lower(trim(severity)) = 'critical') AS critical_alerts,
             COUNT(*) FILTER (lower(trim(severity)) = 'warning') AS warning_alerts,
             COUNT(*) FILTER (coalesce(lower(trim(severity)), '') NOT IN ('critical', 'warning')) AS other_alerts,
             COUNT(*) FILTER (resolved IS DISTINCT FROM true) AS open_alerts
      FROM (SELECT DISTINCT ON (alert_id) * FROM alert_events) GROUP BY ALL)
SELECT coalesce(c.day, a.day) AS day, coalesce(c.farm_id, a.farm_id) AS farm_id, coalesce(readings, 0) AS readings,
       min_temp, avg_temp, median_temp, max_temp, avg_humidity, avg_vpd, max_vpd, avg_health, energy_kwh,
       (SELECT AVG(p.energy_kwh) FROM e p WHERE p.farm_id = coalesce(c.farm_id, a.farm_id)
          AND p.day BETWEEN coalesce(c.day, a.day) - 7 AND coalesce(c.day, a.day) - 1) AS prior_energy_kwh,
       coalesce(critical_alerts, 0) AS critical_alerts, coalesce(warning_alerts, 0) AS warning_alerts,
       coalesce(other_alerts, 0) AS other_alerts, coalesce(open_alerts, 0) AS open_alerts
FROM c JOIN e ON c.day = e.day AND c.farm_id = e.farm_id FULL JOIN a ON a.day = c.day AND a.farm_id = c.farm_id
