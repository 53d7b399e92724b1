SELECT rack_id, species_variety, COUNT(fresh_biomass_est) AS n, AVG(fresh_biomass_est) AS mean,
       VAR_POP(fresh_biomass_est) AS var_pop, STDDEV_POP(fresh_biomass_est) AS std_pop,
       AVG(fresh_biomass_est) - 1.96 * STDDEV_POP(fresh_biomass_est) / SQRT(COUNT(fresh_biomass_est)) AS ci_low,
       AVG(fresh_biomass_est) + 1.96 * STDDEV_POP(fresh_biomass_est) / SQRT(COUNT(fresh_biomass_est)) AS ci_high,
       AVG(fresh_biomass_est) * AVG(essential_oil_yield) AS score
FROM telemetry_wide
WHERE data_integrity_flag = 0
  AND timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 30 DAY
  AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
GROUP BY rack_id, species_variety
