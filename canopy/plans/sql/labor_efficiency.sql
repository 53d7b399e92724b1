SELECT CAST(date_trunc('month', CAST(timestamp AS TIMESTAMP)) AS DATE) AS month, farm_id, zone_id,
       SUM(labor_cost_pro_rata) AS labor_cost, SUM(fresh_biomass_est) / 1000 AS production_kg,
       CASE WHEN SUM(fresh_biomass_est) = 0 THEN NULL
            ELSE SUM(labor_cost_pro_rata) / (SUM(fresh_biomass_est) / 1000) END AS cost_per_kg,
       SUM(system_reboot_count)::BIGINT AS reboots
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
