WITH f AS (
  SELECT fetch_id, location_id, source, fetched_at, TRY_CAST(payload AS JSON) AS doc
  FROM feed_payloads
  WHERE category = 'weather' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
a AS (
  SELECT fetch_id, location_id, source, fetched_at,
         CAST(json_extract(doc, '$.utc_offset_seconds') AS BIGINT) AS off,
         CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) AS tm,
         CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
         CAST(json_extract(doc, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS rh,
         CAST(json_extract(doc, '$.hourly.shortwave_radiation') AS DOUBLE[]) AS rad,
         CAST(json_extract(doc, '$.hourly.cloud_cover') AS DOUBLE[]) AS cc
  FROM f),
e AS (SELECT *, unnest(range(1, len(tm) + 1)) AS i FROM a),
fetched AS (
  SELECT location_id, CAST(TRY_CAST(tm[i] AS TIMESTAMP) - to_seconds(COALESCE(off, 0)) AS TIMESTAMP) AS timestamp,
         t[i] AS temp_c, rh[i] AS humidity_pct, rad[i] AS solar_radiation_w_m2, cc[i] AS cloud_cover_pct,
         source AS api_source, CAST(fetched_at AS TIMESTAMP) AS ingestion_time, 1 AS is_feed, fetch_id
  FROM e),
stored AS (
  SELECT location_id, CAST(timestamp AS TIMESTAMP) AS timestamp, temp_c, humidity_pct, solar_radiation_w_m2,
         cloud_cover_pct, api_source, CAST(ingestion_time AS TIMESTAMP) AS ingestion_time, 0 AS is_feed,
         CAST(-1 AS BIGINT) AS fetch_id
  FROM weather_hourly),
u AS (SELECT * FROM stored UNION ALL SELECT * FROM fetched)
SELECT location_id, timestamp, temp_c, humidity_pct, solar_radiation_w_m2, cloud_cover_pct, api_source,
       ingestion_time
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, timestamp
                                   ORDER BY ingestion_time DESC, is_feed DESC, fetch_id DESC) AS rn
      FROM u)
WHERE rn = 1
