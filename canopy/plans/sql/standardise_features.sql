SELECT 'air_temp_internal' AS feature, m AS median, AVG(COALESCE(CAST(air_temp_internal AS DOUBLE), m)) AS mean,
       STDDEV_POP(COALESCE(CAST(air_temp_internal AS DOUBLE), m)) AS std
FROM telemetry_wide, (SELECT CAST(quantile_disc(CAST(air_temp_internal AS DOUBLE), 0.5) AS DOUBLE) AS m FROM telemetry_wide) q
GROUP BY m
UNION ALL
SELECT 'air_humidity' AS feature, m AS median, AVG(COALESCE(CAST(air_humidity AS DOUBLE), m)) AS mean,
       STDDEV_POP(COALESCE(CAST(air_humidity AS DOUBLE), m)) AS std
FROM telemetry_wide, (SELECT CAST(quantile_disc(CAST(air_humidity AS DOUBLE), 0.5) AS DOUBLE) AS m FROM telemetry_wide) q
GROUP BY m
UNION ALL
SELECT 'light_intensity_ppfd' AS feature, m AS median, AVG(COALESCE(CAST(light_intensity_ppfd AS DOUBLE), m)) AS mean,
       STDDEV_POP(COALESCE(CAST(light_intensity_ppfd AS DOUBLE), m)) AS std
FROM telemetry_wide, (SELECT CAST(quantile_disc(CAST(light_intensity_ppfd AS DOUBLE), 0.5) AS DOUBLE) AS m FROM telemetry_wide) q
GROUP BY m
UNION ALL
SELECT 'co2_level_ambient' AS feature, m AS median, AVG(COALESCE(CAST(co2_level_ambient AS DOUBLE), m)) AS mean,
       STDDEV_POP(COALESCE(CAST(co2_level_ambient AS DOUBLE), m)) AS std
FROM telemetry_wide, (SELECT CAST(quantile_disc(CAST(co2_level_ambient AS DOUBLE), 0.5) AS DOUBLE) AS m FROM telemetry_wide) q
GROUP BY m
UNION ALL
SELECT 'nutrient_solution_ec' AS feature, m AS median, AVG(COALESCE(CAST(nutrient_solution_ec AS DOUBLE), m)) AS mean,
       STDDEV_POP(COALESCE(CAST(nutrient_solution_ec AS DOUBLE), m)) AS std
FROM telemetry_wide, (SELECT CAST(quantile_disc(CAST(nutrient_solution_ec AS DOUBLE), 0.5) AS DOUBLE) AS m FROM telemetry_wide) q
GROUP BY m
