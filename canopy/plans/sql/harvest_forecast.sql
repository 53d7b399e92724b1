WITH cond AS (
  SELECT farm_id, zone_id, AVG(air_temp_internal) AS t, AVG(air_humidity) AS rh,
         AVG(light_intensity_ppfd) AS ppfd, COUNT(*) AS n
  FROM telemetry_wide
  WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 24 HOUR
    AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00'
  GROUP BY farm_id, zone_id),
daily AS (
  SELECT farm_id, zone_id, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day,
         GREATEST(0, AVG(air_temp_internal) - 10) AS g
  FROM telemetry_wide
  WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 20 DAY
    AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00' AND air_temp_internal IS NOT NULL
  GROUP BY ALL),
gdd AS (SELECT farm_id, zone_id, CASE WHEN SUM(g) = 0 THEN 14.0 * COUNT(*) ELSE SUM(g) END AS gdd
        FROM daily GROUP BY farm_id, zone_id),
x AS (
  SELECT c.*, COALESCE(gdd.gdd, 280.0) AS gdd,
         GREATEST(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - rh / 100)) AS vpd,
         ppfd * 16 * 3600 / 1e6 AS dli
  FROM cond c LEFT JOIN gdd USING (farm_id, zone_id)),
y AS (
  SELECT *, LEAST(1.2, GREATEST(0.5, 0.4 * exp(-0.5 * pow((vpd - 1) / 0.5, 2))
             + 0.6 * CASE WHEN dli < 12 THEN dli / 12 WHEN dli > 25 THEN 1 - 0.2 * (dli - 25) / 25
                          ELSE LEAST(1, dli / 17) END)) AS stress
  FROM x),
z AS (
  SELECT *, GREATEST(0, t - 10) * stress AS daily,
         CASE WHEN GREATEST(0, t - 10) * stress = 0 THEN 999.0
              ELSE GREATEST(0, 550 - gdd) / (GREATEST(0, t - 10) * stress) END AS days
  FROM y)
SELECT farm_id, zone_id, gdd, ROUND(stress, 2) AS stress, ROUND(days, 1) AS days_to_harvest,
       CAST(DATE '2026-01-31' + CAST(floor(ROUND(days, 1)) AS INTEGER) AS DATE) AS harvest_date,
       ROUND(60 * exp(-exp(0.15 * exp(1) / 60 * (50 - gdd) + 1)), 1) AS biomass_g,
       CASE WHEN gdd < 150 THEN 'SEEDLING' WHEN gdd < 450 THEN 'VEGETATIVE' WHEN gdd < 550 THEN 'MATURE'
            ELSE 'HARVEST_READY' END AS stage,
       ROUND(0.5 + 0.3 * LEAST(1, n / 100) + 0.2 * stress, 3) AS confidence
FROM z
