WITH d AS (SELECT DISTINCT ON (alert_id) lower(trim(severity)) AS sev, resolved, metadata.alert_type AS alert_type
           FROM alert_events),
t AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE NOT COALESCE(resolved, false)) AS active,
             COUNT(*) FILTER (WHERE COALESCE(resolved, false)) AS res FROM d)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, total AS count, CAST(NULL AS DOUBLE) AS pct FROM t
UNION ALL SELECT 'status', 'active', active, NULL FROM t
UNION ALL SELECT 'status', 'resolved', res, NULL FROM t
UNION ALL SELECT 'resolution_pct', NULL, NULL, CASE WHEN total > 0 THEN 100.0 * res / total ELSE 0.0 END FROM t
UNION ALL SELECT 'severity', l.s, (SELECT COUNT(*) FROM d WHERE d.sev = l.s), NULL
          FROM (VALUES ('critical'), ('warning'), ('info'), ('low')) l(s)
UNION ALL SELECT 'type', alert_type, COUNT(*), NULL FROM d WHERE alert_type IS NOT NULL GROUP BY alert_type
