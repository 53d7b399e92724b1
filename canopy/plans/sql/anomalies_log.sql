SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, lineage_uuid, farm_id, rack_id, module_id,
       data_integrity_flag, anomaly_confidence_score, air_temp_internal, water_ph
FROM telemetry_wide
WHERE data_integrity_flag > 0 OR anomaly_confidence_score > 0.5
ORDER BY timestamp DESC, lineage_uuid DESC LIMIT 10000
