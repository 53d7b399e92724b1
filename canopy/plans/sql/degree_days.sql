WITH daily AS (
  SELECT farm_id, zone_id, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day,
         GREATEST(0, AVG(air_temp_internal) - 10) AS gdd_day
  FROM telemetry_wide
  WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 20 DAY
    AND timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00' AND air_temp_internal IS NOT NULL
  GROUP BY ALL)
SELECT farm_id, zone_id,
       CASE WHEN SUM(gdd_day) = 0 THEN 14.0 * COUNT(*) ELSE SUM(gdd_day) END AS gdd,
       CAST(COUNT(*) AS INTEGER) AS days_covered,
       (CASE WHEN SUM(gdd_day) = 0 THEN 14.0 * COUNT(*) ELSE SUM(gdd_day) END) / COUNT(*) AS daily_gdd
FROM daily GROUP BY farm_id, zone_id
