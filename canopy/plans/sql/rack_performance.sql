SELECT farm_id, rack_id, AVG(fresh_biomass_est) AS avg_biomass, AVG(essential_oil_yield) AS avg_oil,
       AVG(energy_footprint_hourly) AS avg_energy,
       CASE WHEN AVG(energy_footprint_hourly) = 0 THEN NULL
            ELSE AVG(fresh_biomass_est) / AVG(energy_footprint_hourly) END AS biomass_per_energy
FROM telemetry_wide
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 30 DAY
  AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY farm_id, rack_id
