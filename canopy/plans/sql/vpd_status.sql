WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.vendor'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
obj AS (SELECT * FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
, v AS (SELECT partition_id, offset_id, CASE WHEN (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) <> 0 THEN (CASE WHEN json_type(doc, '$.vpd') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.vpd') AS DOUBLE) WHEN json_type(doc, '$.vpd') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.vpd')) AS DOUBLE) END) ELSE 0.6108 * exp(17.27 * COALESCE(CASE WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 25.0) / (COALESCE(CASE WHEN json_exists(doc, '$.temp') THEN CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temp') AS DOUBLE) WHEN json_type(doc, '$.temp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temp')) AS DOUBLE) END WHEN json_exists(doc, '$.temperature') THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END WHEN json_exists(doc, '$.air_temperature') THEN CASE WHEN json_type(doc, '$.air_temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.air_temperature') AS DOUBLE) WHEN json_type(doc, '$.air_temperature') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.air_temperature')) AS DOUBLE) END END, 25.0) + 237.3)) * (1 - COALESCE(CASE WHEN json_exists(doc, '$.rh') THEN CASE WHEN json_type(doc, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.rh') AS DOUBLE) WHEN json_type(doc, '$.rh') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.rh')) AS DOUBLE) END WHEN json_exists(doc, '$.humidity') THEN CASE WHEN json_type(doc, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.humidity') AS DOUBLE) WHEN json_type(doc, '$.humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.humidity')) AS DOUBLE) END WHEN json_exists(doc, '$.relative_humidity') THEN CASE WHEN json_type(doc, '$.relative_humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.relative_humidity') AS DOUBLE) WHEN json_type(doc, '$.relative_humidity') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.relative_humidity')) AS DOUBLE) END END, 60.0) / 100) END AS vpd FROM obj)
SELECT partition_id, offset_id, vpd,
       CASE WHEN vpd < 0.4 THEN 'LOW' WHEN vpd > 1.6 THEN 'HIGH' ELSE 'OPTIMAL' END AS status
FROM v
