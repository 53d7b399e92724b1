WITH f AS (
  SELECT fetch_id, TRY_CAST(payload AS JSON) AS doc FROM feed_payloads WHERE category = 'carbon' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
e AS (
  SELECT fetch_id, unnest(json_extract(doc, '$.data[*]')) AS d FROM f),
u AS (
  SELECT fetch_id, d ->> 'zone' AS zone, CAST(d ->> 'carbonIntensity' AS DOUBLE) AS ci FROM e),
g AS (
  SELECT fetch_id,
         arg_min(zone, (ci, zone)) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS min_zone,
         MIN(ci) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS min_intensity,
         arg_min(zone, (-ci, zone)) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS max_zone,
         MAX(ci) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS max_intensity,
         AVG(ci) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS mean_intensity,
         CAST(COUNT(*) FILTER (WHERE ci IS NOT NULL AND ci <> 0) AS INTEGER) AS zones
  FROM u GROUP BY fetch_id)
SELECT f.fetch_id, min_zone, min_intensity, max_zone, max_intensity, mean_intensity,
       COALESCE(zones, 0) AS zones, CASE WHEN mean_intensity < 100 THEN 'low' WHEN mean_intensity < 300 THEN 'moderate'
               WHEN mean_intensity IS NOT NULL THEN 'high' END AS advice,
       CASE WHEN mean_intensity IS NOT NULL THEN mean_intensity > 500 END AS storage_advice
FROM f LEFT JOIN g USING (fetch_id)
