SELECT farm_id, rack_id, module_id, CAST(timestamp AS TIMESTAMP) AS timestamp, lineage_uuid, air_temp_internal,
       air_humidity, water_ph, health_score, growth_stage
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY farm_id, rack_id, module_id
                                   ORDER BY timestamp DESC, lineage_uuid DESC) AS rn
      FROM telemetry_wide)
WHERE rn = 1 AND timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 7 DAY
