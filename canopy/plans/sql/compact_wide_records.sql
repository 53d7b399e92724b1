SELECT farm_id, parcel_id, rack_id, level_index, module_id, CAST(timestamp AS TIMESTAMP) AS timestamp,
       strftime(CAST(timestamp AS TIMESTAMP), '%Y%m') AS month,
       MAX(lineage_uuid) AS lineage_uuid,
       arg_max(air_temp_internal, lineage_uuid) AS air_temp_internal,
       arg_max(health_score, lineage_uuid) AS health_score,
       arg_max(fresh_biomass_est, lineage_uuid) AS fresh_biomass_est
FROM telemetry_wide
GROUP BY farm_id, parcel_id, rack_id, level_index, module_id, timestamp
