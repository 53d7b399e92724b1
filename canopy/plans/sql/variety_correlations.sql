WITH c AS (SELECT * FROM telemetry_wide
           WHERE data_integrity_flag = 0
             AND timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 30 DAY
             AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'),
p AS (
  SELECT species_variety, 'dli~biomass' AS pair, light_dli_accumulated AS x, fresh_biomass_est AS y FROM c
  UNION ALL SELECT species_variety, 'temperature~oil', air_temp_internal, essential_oil_yield FROM c
  UNION ALL SELECT species_variety, 'co2~growth', co2_level_ambient, relative_growth_rate FROM c
  UNION ALL SELECT species_variety, 'potassium~conductance', nutrient_k_potassium, stomatal_conductance FROM c),
s AS (
  SELECT species_variety, pair, COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         COVAR_POP(x, y) AS cv,
         STDDEV_POP(x) FILTER (WHERE y IS NOT NULL) AS sx, STDDEV_POP(y) FILTER (WHERE x IS NOT NULL) AS sy
  FROM p GROUP BY ALL),
r AS (SELECT *, CASE WHEN n >= 2 AND sx * sy <> 0 THEN cv / (sx * sy) END AS r FROM s)
SELECT species_variety, pair, r, n,
       CASE WHEN abs(r) > 0.8 THEN 'STRONG_LINK' WHEN abs(r) > 0.5 THEN 'MODERATE_LINK' ELSE 'NO_LINK' END AS link
FROM r
