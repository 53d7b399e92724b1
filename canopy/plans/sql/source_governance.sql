SELECT data_source_type, COUNT(*) AS readings, AVG(source_reliability_score) AS avg_reliability,
       AVG(data_integrity_flag) AS avg_integrity_flag, COUNT(DISTINCT (farm_id, zone_id)) AS zones,
       COUNT(DISTINCT (farm_id, rack_id)) AS racks,
       AVG(CASE WHEN ext_temp_nasa > 0 THEN 1.0 ELSE 0.0 END) AS weather_share
FROM telemetry_wide GROUP BY data_source_type
