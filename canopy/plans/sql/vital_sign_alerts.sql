SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp, module_id, 'N_DEFICIT' AS alert,
       'critical' AS severity, 'INJECT_NUTRIENT' AS action, nutrient_n_total AS value, 0.9 * ref_n_target AS threshold
FROM telemetry_wide WHERE nutrient_n_total < 0.9 * ref_n_target
UNION ALL
SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP), module_id, 'VPD_HIGH', 'warning', 'MIST',
       vapor_pressure_deficit, 1.5 FROM telemetry_wide WHERE vapor_pressure_deficit > 1.5
UNION ALL
SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP), module_id, 'VPD_LOW', 'warning', 'VENTILATE',
       vapor_pressure_deficit, 0.4 FROM telemetry_wide WHERE vapor_pressure_deficit < 0.4
