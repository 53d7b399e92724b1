SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp, farm_id, rack_id, module_id, commands,
       CAST(len(commands) AS INTEGER) AS trigger_count
FROM (SELECT *, list_filter([
        CASE WHEN leak_detection_status = 1 THEN 'PUMP_OFF' END,
        CASE WHEN emergency_stop_status = 1 THEN 'CUT_POWER' END,
        CASE WHEN irrigation_line_pressure > 5 THEN 'OPEN_RELIEF_VALVE' END,
        CASE WHEN network_latency_ms > 5000 THEN 'SAFE_MODE' END], lambda x: x IS NOT NULL) AS commands
      FROM telemetry_wide)
WHERE len(commands) > 0
