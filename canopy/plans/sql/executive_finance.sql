SELECT CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day, farm_id, parcel_id,
       SUM(energy_footprint_hourly * energy_price_kwh) AS energy_cost, SUM(daily_rent_cost) AS rent,
       SUM(operational_cost_total) AS opex, SUM(fresh_biomass_est) / 1000 AS production_kg,
       SUM(fresh_biomass_est) / 1000 * AVG(market_price_kg) AS revenue,
       SUM(fresh_biomass_est) / 1000 * AVG(market_price_kg) - SUM(energy_footprint_hourly * energy_price_kwh)
         - SUM(operational_cost_total) AS profitability,
       AVG(master_compliance_index) AS compliance, SUM(carbon_footprint_per_kg) AS carbon,
       AVG(water_recycled_rate) AS water_recycled
FROM telemetry_wide WHERE data_integrity_flag IN (0, 1)
GROUP BY ALL
