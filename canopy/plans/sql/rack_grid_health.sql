SELECT rack_id, level_index,
       TRY_CAST(NULLIF(regexp_extract(position_x_y, 'X([0-9]+)', 1), '') AS INTEGER) AS grid_x,
       TRY_CAST(NULLIF(regexp_extract(position_x_y, 'Y([0-9]+)', 1), '') AS INTEGER) AS grid_y,
       arg_max(health_score, (timestamp, lineage_uuid)) AS health_score,
       arg_max(species_variety, (timestamp, lineage_uuid)) AS species_variety
FROM telemetry_wide WHERE farm_id = 'FARM00001'
GROUP BY ALL
