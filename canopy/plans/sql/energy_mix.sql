WITH f AS (
  SELECT fetch_id, fetched_at, TRY_CAST(payload AS JSON) AS doc FROM feed_payloads WHERE category = 'energy' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
r AS (SELECT fetch_id, fetched_at, unnest(json_extract(doc, '$.results[*]')) AS r FROM f),
l AS (
  SELECT fetch_id, fetched_at,
         COALESCE(arg_max(CAST(r ->> 'nuclear' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'nuclear' IS NOT NULL), 0.0) AS nuclear,
         COALESCE(arg_max(CAST(r ->> 'wind' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'wind' IS NOT NULL), 0.0) AS wind,
         COALESCE(arg_max(CAST(r ->> 'solar' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'solar' IS NOT NULL), 0.0) AS solar,
         COALESCE(arg_max(CAST(r ->> 'hydraulic' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'hydraulic' IS NOT NULL), 0.0) AS hydraulic,
         COALESCE(arg_max(CAST(r ->> 'bioenergy' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'bioenergy' IS NOT NULL), 0.0) AS bioenergy,
         COALESCE(arg_max(CAST(r ->> 'gas' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'gas' IS NOT NULL), 0.0) AS gas,
         COALESCE(arg_max(CAST(r ->> 'coal' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'coal' IS NOT NULL), 0.0) AS coal,
         COALESCE(arg_max(CAST(r ->> 'oil' AS DOUBLE), TRY_CAST(r ->> 'date_heure' AS TIMESTAMPTZ)) FILTER (WHERE r ->> 'oil' IS NOT NULL), 0.0) AS oil
  FROM r GROUP BY fetch_id, fetched_at),
s AS (SELECT *, nuclear + wind + solar + hydraulic + bioenergy + gas + coal + oil AS total_mw FROM l)
SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, total_mw,
       CASE WHEN total_mw <> 0 THEN ROUND(100 * (wind + solar + hydraulic + bioenergy) / total_mw, 2) END AS renewable_pct,
       CASE WHEN total_mw <> 0 THEN ROUND(100 * nuclear / total_mw, 2) END AS nuclear_pct,
       CASE WHEN total_mw <> 0 THEN ROUND(100 * (gas + coal + oil) / total_mw, 2) END AS fossil_pct
FROM s
