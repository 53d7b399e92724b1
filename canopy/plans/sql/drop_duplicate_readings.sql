SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, sensor_hardware_id,
       MIN(lineage_uuid) AS lineage_uuid, arg_min(air_temp_internal, lineage_uuid) AS air_temp_internal
FROM telemetry_wide GROUP BY timestamp, sensor_hardware_id
