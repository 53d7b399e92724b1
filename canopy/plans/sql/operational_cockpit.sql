SELECT farm_id, rack_id, level_index, zone_id,
       arg_max(air_temp_internal, (timestamp, lineage_uuid)) AS temperature,
       arg_max(air_humidity, (timestamp, lineage_uuid)) AS humidity,
       arg_max(nutrient_solution_ec, (timestamp, lineage_uuid)) AS ec,
       arg_max(water_ph, (timestamp, lineage_uuid)) AS ph,
       arg_max(maintenance_urgency_score, (timestamp, lineage_uuid)) AS urgency,
       arg_max(leak_detection_status, (timestamp, lineage_uuid)) AS leak,
       arg_max(emergency_stop_status, (timestamp, lineage_uuid)) AS emergency_stop,
       CAST(MAX(timestamp) AS TIMESTAMP) AS last_seen,
       CAST(floor(epoch(TIMESTAMPTZ '2026-01-31 00:00:00+00') - epoch(MAX(timestamp))) AS BIGINT) AS latency_s
FROM telemetry_wide
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 HOUR
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY ALL
