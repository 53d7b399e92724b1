WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.vendor'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
obj AS (SELECT * FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
, a AS (
  SELECT partition_id, offset_id, CASE WHEN json_exists(doc, '$.ph') THEN CASE WHEN json_type(doc, '$.ph') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.ph') AS DOUBLE) WHEN json_type(doc, '$.ph') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.ph')) AS DOUBLE) END WHEN json_exists(doc, '$.pH') THEN CASE WHEN json_type(doc, '$.pH') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.pH') AS DOUBLE) WHEN json_type(doc, '$.pH') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.pH')) AS DOUBLE) END WHEN json_exists(doc, '$.water_ph') THEN CASE WHEN json_type(doc, '$.water_ph') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.water_ph') AS DOUBLE) WHEN json_type(doc, '$.water_ph') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.water_ph')) AS DOUBLE) END END AS ph, CASE WHEN (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) <> 0 THEN (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) ELSE 0.6108 * exp(17.27 * COALESCE(CASE WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 25.0) / (COALESCE(CASE WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 25.0) + 237.3)) * (1 - COALESCE(CASE WHEN json_exists(doc, '$.rh') THEN CASE WHEN json_type(doc, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.rh') AS DOUBLE) WHEN json_type(doc, '$.rh') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.rh')) AS DOUBLE) END WHEN json_exists(doc, '$.humidity') THEN CASE WHEN json_type(doc, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.humidity') AS DOUBLE) WHEN json_type(doc, '$.humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.humidity')) AS DOUBLE) END WHEN json_exists(doc, '$.relative_humidity') THEN CASE WHEN json_type(doc, '$.relative_humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.relative_humidity') AS DOUBLE) WHEN json_type(doc, '$.relative_humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.relative_humidity')) AS DOUBLE) END END, 60.0) / 100) END AS vpd, COALESCE(CASE WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 25.0) AS t, json_exists(doc, '$.drift_type') AS drift,
         concat_ws('_', CASE WHEN json_exists(doc, '$.farm_id') THEN json_extract_string(doc, '$.farm_id') WHEN json_exists(doc, '$.farmId') THEN json_extract_string(doc, '$.farmId') WHEN json_exists(doc, '$.farm') THEN json_extract_string(doc, '$.farm') END, CASE WHEN json_exists(doc, '$.rack_id') THEN json_extract_string(doc, '$.rack_id') WHEN json_exists(doc, '$.rackId') THEN json_extract_string(doc, '$.rackId') WHEN json_exists(doc, '$.rack') THEN json_extract_string(doc, '$.rack') END, CASE WHEN json_exists(doc, '$.module_id') THEN json_extract_string(doc, '$.module_id') WHEN json_exists(doc, '$.moduleId') THEN json_extract_string(doc, '$.moduleId') END) AS zone, COALESCE(CASE WHEN json_type(doc, '$.drift_intensity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.drift_intensity') AS DOUBLE) WHEN json_type(doc, '$.drift_intensity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.drift_intensity')) AS DOUBLE) END, 1.0) AS intensity
  FROM obj),
h AS (SELECT *, 100 - 2 * abs(t - 24) - 10 * abs(ph - 6.0) - 5 * abs(vpd - 1) AS health FROM a)
SELECT partition_id, offset_id,
       CASE WHEN COALESCE(health < 70, false) OR COALESCE(ph < 5.5, false) THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       CASE WHEN ph < 5.5 THEN 'PH_UP' WHEN ph > 7 THEN 'PH_DOWN' WHEN vpd < 0.4 THEN 'HUMIDIFY'
            WHEN vpd > 1.6 THEN 'VENTILATE' ELSE 'MONITOR' END AS action,
       zone, health, 10 * intensity AS power
FROM h
WHERE COALESCE(ph < 5.5, false) OR COALESCE(ph > 7, false) OR COALESCE(health < 80, false) OR drift
