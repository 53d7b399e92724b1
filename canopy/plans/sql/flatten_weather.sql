WITH f AS (
  SELECT fetch_id, location_id, source, TRY_CAST(payload AS JSON) AS doc
  FROM feed_payloads WHERE category = 'weather' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
a AS (
  SELECT fetch_id, location_id, source,
         CAST(json_extract(doc, '$.utc_offset_seconds') AS BIGINT) AS off,
         CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) AS tm,
         CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
         CAST(json_extract(doc, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS rh,
         CAST(json_extract(doc, '$.hourly.shortwave_radiation') AS DOUBLE[]) AS rad,
         CAST(json_extract(doc, '$.hourly.cloud_cover') AS DOUBLE[]) AS cc
  FROM f),
e AS (SELECT *, unnest(range(1, len(tm) + 1)) AS i FROM a)
SELECT fetch_id, location_id,
       CAST(TRY_CAST(tm[i] AS TIMESTAMP) - to_seconds(COALESCE(off, 0)) AS TIMESTAMP) AS ts,
       t[i] AS temperature_c, rh[i] AS humidity_pct, rad[i] AS radiation_w_m2, cc[i] AS cloud_cover_pct, source
FROM e
