WITH last AS (
  SELECT farm_id, module_id,
         arg_max(fresh_biomass_est, (timestamp, lineage_uuid)) AS biomass,
         arg_max(relative_growth_rate, (timestamp, lineage_uuid)) AS rate
  FROM telemetry_wide WHERE timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
  GROUP BY farm_id, module_id)
SELECT farm_id, module_id, biomass, rate,
       GREATEST(0, (50 - biomass) / GREATEST(0.1, rate)) AS days,
       CAST(DATE '2026-01-31' + CAST(floor(GREATEST(0, (50 - biomass) / GREATEST(0.1, rate))) AS INTEGER) AS DATE) AS target_date,
       CASE WHEN biomass IS NULL THEN NULL
            WHEN GREATEST(0, (50 - biomass) / GREATEST(0.1, rate)) < 20 THEN 'ON_TRACK' ELSE 'DELAYED' END AS status
FROM last
