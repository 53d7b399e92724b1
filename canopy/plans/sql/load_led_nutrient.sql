WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic IN ('telemetry.led', 'telemetry.nutrient')),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
recs AS (
  SELECT topic, unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END) AS rec
  FROM docs WHERE doc IS NOT NULL),
o AS (SELECT * FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT CASE WHEN topic = 'telemetry.led' THEN 'led' ELSE 'nutrient' END AS kind,
       COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(rec, '$.timestamp')) AS TIMESTAMPTZ) AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS timestamp,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(translate(json_extract_string(rec, '$.farm_id'), chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS farm_id,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(translate(json_extract_string(rec, '$.rack_id'), chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS rack_id,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(translate(CASE WHEN json_extract_string(rec, '$.level_id') IS NOT NULL THEN json_extract_string(rec, '$.level_id') ELSE json_extract_string(rec, '$.level_index') END, chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS level_id,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(CASE WHEN json_type(rec, '$.light_intensity_ppfd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.light_intensity_ppfd') AS DOUBLE) WHEN json_type(rec, '$.light_intensity_ppfd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.light_intensity_ppfd')) AS DOUBLE) END, 0.0) ELSE 0.0 END AS ppfd,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(CASE WHEN json_type(rec, '$.light_ratio_red_blue') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.light_ratio_red_blue') AS DOUBLE) WHEN json_type(rec, '$.light_ratio_red_blue') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.light_ratio_red_blue')) AS DOUBLE) END, 0.0) ELSE 0.0 END AS ratio_rb,
       CASE WHEN topic = 'telemetry.led' THEN COALESCE(translate(json_extract_string(rec, '$.spectral_recipe_id'), chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS spectral_recipe_id,
       CASE WHEN NOT topic = 'telemetry.led' THEN COALESCE(translate(json_extract_string(rec, '$.zone_id'), chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS zone_id,
       CASE WHEN NOT topic = 'telemetry.led' THEN COALESCE(translate(json_extract_string(rec, '$.tank_id'), chr(9) || chr(10) || chr(13), '   '), '') ELSE '' END AS tank_id,
       CASE WHEN NOT topic = 'telemetry.led' THEN COALESCE(CASE WHEN json_type(rec, '$.nutrient_n_total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.nutrient_n_total') AS DOUBLE) WHEN json_type(rec, '$.nutrient_n_total') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.nutrient_n_total')) AS DOUBLE) END, 0.0) ELSE 0.0 END AS n_total,
       CASE WHEN NOT topic = 'telemetry.led' THEN COALESCE(CASE WHEN json_type(rec, '$.nutrient_p_phosphorus') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.nutrient_p_phosphorus') AS DOUBLE) WHEN json_type(rec, '$.nutrient_p_phosphorus') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.nutrient_p_phosphorus')) AS DOUBLE) END, 0.0) ELSE 0.0 END AS p_total
FROM o
