SELECT CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day, farm_id, rack_id,
       AVG(nutrient_n_total) AS n_actual, AVG(ref_n_target) AS n_target,
       AVG(nutrient_p_phosphorus) AS p_actual, AVG(ref_p_target) AS p_target,
       AVG(nutrient_k_potassium) AS k_actual, AVG(ref_k_target) AS k_target,
       AVG(nutrient_n_total) - AVG(ref_n_target) AS n_deviation,
       AVG(root_shoot_ratio) AS root_ratio, AVG(water_ph) AS ph
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
