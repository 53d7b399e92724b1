SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp,
       CAST(LEAST(100, (CASE WHEN nutrient_n_total < 100 THEN 50 ELSE 0 END)
                     + (CASE WHEN nutrient_n_total > 200 THEN 20 ELSE 0 END)
                     + (CASE WHEN air_temp_internal > 28 THEN 80 ELSE 0 END)) AS INTEGER) AS urgency,
       concat_ws(',', CASE WHEN nutrient_n_total < 100 THEN 'N_LOW' END,
                      CASE WHEN nutrient_n_total > 200 THEN 'N_HIGH' END,
                      CASE WHEN air_temp_internal > 28 THEN 'TEMP_HIGH' END) AS reasons,
       CASE WHEN COALESCE(nutrient_n_total < 100, false) OR COALESCE(nutrient_n_total > 200, false)
                 OR COALESCE(air_temp_internal > 28, false) THEN 'ACTIVE' ELSE 'NORMAL' END AS status
FROM telemetry_wide
