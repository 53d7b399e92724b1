SELECT CAST(date_trunc('month', CAST(timestamp AS TIMESTAMP)) AS DATE) AS month, farm_id, parcel_id,
       100 * AVG(is_compliant_lease) AS lease_compliance_pct, MIN(lease_index_value) AS min_lease_index,
       SUM(carbon_credit_value) AS carbon_credits, AVG(water_recycled_rate) AS avg_recycling,
       AVG(renewable_energy_pct) AS avg_renewables, AVG(master_compliance_index) AS global_score
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
