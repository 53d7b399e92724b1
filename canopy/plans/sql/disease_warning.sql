SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour, farm_id, rack_id, species_variety,
       AVG(vapor_pressure_deficit) AS avg_vpd, AVG(leaf_wetness_duration) AS avg_wetness,
       MAX(anthocyanin_index) AS max_anthocyanin, COUNT(*) FILTER (WHERE risk_pest_outbreak > 0.7) AS high_pest_rows,
       AVG(health_score) AS avg_health,
       CASE WHEN AVG(health_score) < 0.6 THEN 'CRITICAL' WHEN AVG(health_score) < 0.8 THEN 'WARNING'
            ELSE 'HEALTHY' END AS status
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
