SELECT farm_id, module_id, CAST(timestamp AS TIMESTAMP) AS timestamp, lineage_uuid, air_temp_internal,
       AVG(air_temp_internal) OVER (PARTITION BY farm_id, module_id ORDER BY timestamp, lineage_uuid
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
FROM telemetry_wide
