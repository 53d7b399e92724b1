WITH f AS (
  SELECT location_id, TRY_CAST(payload AS JSON) AS doc FROM feed_payloads WHERE category = 'air_quality' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
e AS (SELECT location_id, unnest(json_extract(doc, '$.results[*]')) AS r FROM f),
v AS (
  SELECT location_id, lower(r ->> 'parameter') AS parameter,
         CASE WHEN json_type(r, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(r ->> 'value' AS DOUBLE)
              WHEN json_type(r, '$.value') = 'VARCHAR' THEN TRY_CAST(trim(r ->> 'value') AS DOUBLE) END AS value
  FROM e),
bands(parameter, good, moderate, poor) AS (VALUES ('pm25', 15.0, 35.0, 55.0), ('pm10', 45.0, 75.0, 100.0),
                                                  ('no2', 40.0, 100.0, 200.0), ('o3', 60.0, 100.0, 140.0)),
g AS (
  SELECT location_id, parameter, AVG(value) AS mean, MIN(value) AS min, MAX(value) AS max, COUNT(*) AS n
  FROM v WHERE value IS NOT NULL GROUP BY ALL),
b AS (
  SELECT g.*, CASE WHEN bands.good IS NULL THEN 'unknown' WHEN mean <= good THEN 'good'
                   WHEN mean <= moderate THEN 'moderate' WHEN mean <= poor THEN 'poor' ELSE 'very_poor' END AS band
  FROM g LEFT JOIN bands USING (parameter)),
w AS (
  SELECT location_id, MAX(CASE band WHEN 'good' THEN 0 WHEN 'moderate' THEN 1 WHEN 'poor' THEN 2
                                    WHEN 'very_poor' THEN 3 END) AS wi
  FROM b GROUP BY location_id)
SELECT b.location_id, parameter, mean, min, max, n, band,
       CASE wi WHEN 0 THEN 'good' WHEN 1 THEN 'moderate' WHEN 2 THEN 'poor' WHEN 3 THEN 'very_poor' END AS worst_band,
       parameter = 'pm25' AND mean > 35 AS pm25_advice
FROM b LEFT JOIN w USING (location_id)
