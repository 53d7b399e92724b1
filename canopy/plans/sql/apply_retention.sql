SELECT 'telemetry_wide' AS table_name,
       COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 5 YEAR) AS rows_kept,
       COUNT(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 5 YEAR) AS rows_removed
FROM telemetry_wide
UNION ALL
SELECT 'yield_predictions',
       COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 90 DAY),
       COUNT(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 90 DAY)
FROM yield_predictions
UNION ALL
SELECT 'quality_grades',
       COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 YEAR),
       COUNT(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 YEAR)
FROM quality_grades
