WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.vendor'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
obj AS (SELECT * FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')

SELECT partition_id, offset_id,
       COALESCE(CASE WHEN json_exists(doc, '$.timestamp') THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.timestamp')) AS TIMESTAMPTZ) AS TIMESTAMP) END WHEN json_exists(doc, '$.event_time') THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.event_time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.event_time')) AS TIMESTAMPTZ) AS TIMESTAMP) END WHEN json_exists(doc, '$.time') THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.time')) AS TIMESTAMPTZ) AS TIMESTAMP) END END, TIMESTAMP '2026-01-31 00:00:00') AS timestamp,
       COALESCE(CASE WHEN json_exists(doc, '$.farm_id') THEN json_extract_string(doc, '$.farm_id') WHEN json_exists(doc, '$.farmId') THEN json_extract_string(doc, '$.farmId') WHEN json_exists(doc, '$.farm') THEN json_extract_string(doc, '$.farm') END, '') AS farm_id, COALESCE(CASE WHEN json_exists(doc, '$.rack_id') THEN json_extract_string(doc, '$.rack_id') WHEN json_exists(doc, '$.rackId') THEN json_extract_string(doc, '$.rackId') WHEN json_exists(doc, '$.rack') THEN json_extract_string(doc, '$.rack') END, '') AS rack_id, COALESCE(CASE WHEN json_exists(doc, '$.module_id') THEN json_extract_string(doc, '$.module_id') WHEN json_exists(doc, '$.moduleId') THEN json_extract_string(doc, '$.moduleId') END, '') AS module_id,
       COALESCE(CAST(CASE WHEN json_exists(doc, '$.level_index') THEN CASE WHEN json_type(doc, '$.level_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.level_index') AS DOUBLE) WHEN json_type(doc, '$.level_index') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.level_index')) AS DOUBLE) END WHEN json_exists(doc, '$.levelIndex') THEN CASE WHEN json_type(doc, '$.levelIndex') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.levelIndex') AS DOUBLE) WHEN json_type(doc, '$.levelIndex') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.levelIndex')) AS DOUBLE) END WHEN json_exists(doc, '$.level') THEN CASE WHEN json_type(doc, '$.level') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.level') AS DOUBLE) WHEN json_type(doc, '$.level') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.level')) AS DOUBLE) END END AS INTEGER), 1) AS level_index,
       CAST(COALESCE(CASE WHEN json_exists(doc, '$.air_temp_internal') THEN CASE WHEN json_type(doc, '$.air_temp_internal') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temp_internal') AS DOUBLE) WHEN json_type(doc, '$.air_temp_internal') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temp_internal')) AS DOUBLE) END WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 0) AS DOUBLE) AS air_temp_internal, CAST(COALESCE(CASE WHEN json_exists(doc, '$.air_humidity') THEN CASE WHEN json_type(doc, '$.air_humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_humidity') AS DOUBLE) WHEN json_type(doc, '$.air_humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_humidity')) AS DOUBLE) END WHEN json_exists(doc, '$.rh') THEN CASE WHEN json_type(doc, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.rh') AS DOUBLE) WHEN json_type(doc, '$.rh') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.rh')) AS DOUBLE) END WHEN json_exists(doc, '$.humidity') THEN CASE WHEN json_type(doc, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.humidity') AS DOUBLE) WHEN json_type(doc, '$.humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.humidity')) AS DOUBLE) END WHEN json_exists(doc, '$.relative_humidity') THEN CASE WHEN json_type(doc, '$.relative_humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.relative_humidity') AS DOUBLE) WHEN json_type(doc, '$.relative_humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.relative_humidity')) AS DOUBLE) END END, 0) AS DOUBLE) AS air_humidity, CAST(COALESCE(CASE WHEN json_exists(doc, '$.co2_level_ambient') THEN CASE WHEN json_type(doc, '$.co2_level_ambient') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.co2_level_ambient') AS DOUBLE) WHEN json_type(doc, '$.co2_level_ambient') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.co2_level_ambient')) AS DOUBLE) END WHEN json_exists(doc, '$.co2') THEN CASE WHEN json_type(doc, '$.co2') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.co2') AS DOUBLE) WHEN json_type(doc, '$.co2') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.co2')) AS DOUBLE) END WHEN json_exists(doc, '$.co2_level') THEN CASE WHEN json_type(doc, '$.co2_level') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.co2_level') AS DOUBLE) WHEN json_type(doc, '$.co2_level') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.co2_level')) AS DOUBLE) END WHEN json_exists(doc, '$.carbon_dioxide') THEN CASE WHEN json_type(doc, '$.carbon_dioxide') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.carbon_dioxide') AS DOUBLE) WHEN json_type(doc, '$.carbon_dioxide') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.carbon_dioxide')) AS DOUBLE) END END, 0) AS INTEGER) AS co2_level_ambient,
       CAST(COALESCE(CASE WHEN json_exists(doc, '$.light_intensity_ppfd') THEN CASE WHEN json_type(doc, '$.light_intensity_ppfd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.light_intensity_ppfd') AS DOUBLE) WHEN json_type(doc, '$.light_intensity_ppfd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.light_intensity_ppfd')) AS DOUBLE) END WHEN json_exists(doc, '$.ppfd') THEN CASE WHEN json_type(doc, '$.ppfd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.ppfd') AS DOUBLE) WHEN json_type(doc, '$.ppfd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.ppfd')) AS DOUBLE) END WHEN json_exists(doc, '$.PPFD') THEN CASE WHEN json_type(doc, '$.PPFD') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.PPFD') AS DOUBLE) WHEN json_type(doc, '$.PPFD') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.PPFD')) AS DOUBLE) END WHEN json_exists(doc, '$.par') THEN CASE WHEN json_type(doc, '$.par') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.par') AS DOUBLE) WHEN json_type(doc, '$.par') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.par')) AS DOUBLE) END END, 0) AS DOUBLE) AS light_intensity_ppfd, CAST(COALESCE(CASE WHEN json_exists(doc, '$.water_ph') THEN CASE WHEN json_type(doc, '$.water_ph') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.water_ph') AS DOUBLE) WHEN json_type(doc, '$.water_ph') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.water_ph')) AS DOUBLE) END WHEN json_exists(doc, '$.ph') THEN CASE WHEN json_type(doc, '$.ph') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.ph') AS DOUBLE) WHEN json_type(doc, '$.ph') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.ph')) AS DOUBLE) END WHEN json_exists(doc, '$.pH') THEN CASE WHEN json_type(doc, '$.pH') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.pH') AS DOUBLE) WHEN json_type(doc, '$.pH') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.pH')) AS DOUBLE) END END, 0) AS DOUBLE) AS water_ph, CAST(COALESCE(CASE WHEN json_exists(doc, '$.nutrient_solution_ec') THEN CASE WHEN json_type(doc, '$.nutrient_solution_ec') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.nutrient_solution_ec') AS DOUBLE) WHEN json_type(doc, '$.nutrient_solution_ec') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.nutrient_solution_ec')) AS DOUBLE) END WHEN json_exists(doc, '$.ec') THEN CASE WHEN json_type(doc, '$.ec') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.ec') AS DOUBLE) WHEN json_type(doc, '$.ec') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.ec')) AS DOUBLE) END WHEN json_exists(doc, '$.EC') THEN CASE WHEN json_type(doc, '$.EC') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.EC') AS DOUBLE) WHEN json_type(doc, '$.EC') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.EC')) AS DOUBLE) END END, 0) AS DOUBLE) AS nutrient_solution_ec,
       CASE WHEN (CASE WHEN json_exists(doc, '$.growth_stage') THEN json_extract_string(doc, '$.growth_stage') END) IN ('Semis', 'Végétatif', 'Bouton', 'Récolte') THEN (CASE WHEN json_exists(doc, '$.growth_stage') THEN json_extract_string(doc, '$.growth_stage') END) ELSE 'Végétatif' END AS growth_stage,
       CASE WHEN (CASE WHEN json_exists(doc, '$.quality_grade_prediction') THEN json_extract_string(doc, '$.quality_grade_prediction') END) IN ('Premium', 'Standard', 'Rejet') THEN (CASE WHEN json_exists(doc, '$.quality_grade_prediction') THEN json_extract_string(doc, '$.quality_grade_prediction') END) ELSE 'Standard' END AS quality_grade_prediction,
       CASE WHEN (CASE WHEN json_exists(doc, '$.data_source_type') THEN json_extract_string(doc, '$.data_source_type') WHEN json_exists(doc, '$.sourceType') THEN json_extract_string(doc, '$.sourceType') WHEN json_exists(doc, '$.source') THEN json_extract_string(doc, '$.source') END) IN ('IoT', 'API', 'ML', 'Lab') THEN (CASE WHEN json_exists(doc, '$.data_source_type') THEN json_extract_string(doc, '$.data_source_type') WHEN json_exists(doc, '$.sourceType') THEN json_extract_string(doc, '$.sourceType') WHEN json_exists(doc, '$.source') THEN json_extract_string(doc, '$.source') END) ELSE 'IoT' END AS data_source_type,
       COALESCE(TRY_CAST(json_extract_string(doc, '$.expected_harvest_date') AS DATE), DATE '2026-01-01') AS expected_harvest_date
FROM obj
