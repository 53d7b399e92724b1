WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.raw'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs)
SELECT partition_id, offset_id,
       CASE WHEN (CASE WHEN json_exists(doc, '$.metrics.temperature_value') AND (CASE WHEN json_type(doc, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.temperature_value')) AS DOUBLE) END) IS NULL THEN 'value:temperature' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.temperature_unit'))), 'C') IN ('C', 'CELSIUS', 'F', 'FAHRENHEIT') THEN 'unit:temperature' END) IS NULL THEN CAST(CASE WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.temperature_unit'))), 'C') IN ('C', 'CELSIUS') THEN (CASE WHEN json_exists(doc, '$.metrics.temperature_value') THEN CASE WHEN json_type(doc, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.temperature_value')) AS DOUBLE) END ELSE NULL END) WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.temperature_unit'))), 'C') IN ('F', 'FAHRENHEIT') THEN ((CASE WHEN json_exists(doc, '$.metrics.temperature_value') THEN CASE WHEN json_type(doc, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.temperature_value')) AS DOUBLE) END ELSE NULL END) - 32) * 5 / 9 END AS DOUBLE) END AS temperature_c,
       CASE WHEN (CASE WHEN json_exists(doc, '$.metrics.pressure_value') AND (CASE WHEN json_type(doc, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.pressure_value')) AS DOUBLE) END) IS NULL THEN 'value:pressure' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.pressure_unit'))), 'PA') IN ('PA', 'PASCAL', 'PASCALS', 'KPA', 'BAR') THEN 'unit:pressure' END) IS NULL THEN CASE WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.pressure_unit'))), 'PA') IN ('PA', 'PASCAL', 'PASCALS') THEN (CASE WHEN json_exists(doc, '$.metrics.pressure_value') THEN CASE WHEN json_type(doc, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.pressure_value')) AS DOUBLE) END ELSE 101325.0 END) / 1000 WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.pressure_unit'))), 'PA') = 'KPA' THEN (CASE WHEN json_exists(doc, '$.metrics.pressure_value') THEN CASE WHEN json_type(doc, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.pressure_value')) AS DOUBLE) END ELSE 101325.0 END) WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.pressure_unit'))), 'PA') = 'BAR' THEN (CASE WHEN json_exists(doc, '$.metrics.pressure_value') THEN CASE WHEN json_type(doc, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.pressure_value')) AS DOUBLE) END ELSE 101325.0 END) * 100 END END AS pressure_kpa,
       CASE WHEN (CASE WHEN json_exists(doc, '$.metrics.light_value') AND (CASE WHEN json_type(doc, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.light_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.light_value')) AS DOUBLE) END) IS NULL THEN 'value:light' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.light_unit'))), 'LUX') IN ('LUX', 'PPFD', 'UMOL') THEN 'unit:light' END) IS NULL THEN CASE WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.light_unit'))), 'LUX') = 'LUX' THEN (CASE WHEN json_exists(doc, '$.metrics.light_value') THEN CASE WHEN json_type(doc, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.light_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.light_value')) AS DOUBLE) END ELSE 0.0 END) * 0.0185 WHEN COALESCE(upper(trim(json_extract_string(doc, '$.metrics.light_unit'))), 'LUX') IN ('PPFD', 'UMOL') THEN (CASE WHEN json_exists(doc, '$.metrics.light_value') THEN CASE WHEN json_type(doc, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.light_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.light_value')) AS DOUBLE) END ELSE 0.0 END) END END AS light_ppfd,
       COALESCE(CASE WHEN json_exists(doc, '$.metrics.temperature_value') AND (CASE WHEN json_type(doc, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.temperature_value')) AS DOUBLE) END) IS NULL THEN 'value:temperature' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.temperature_unit'))), 'C') IN ('C', 'CELSIUS', 'F', 'FAHRENHEIT') THEN 'unit:temperature' END, CASE WHEN json_exists(doc, '$.metrics.pressure_value') AND (CASE WHEN json_type(doc, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.pressure_value')) AS DOUBLE) END) IS NULL THEN 'value:pressure' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.pressure_unit'))), 'PA') IN ('PA', 'PASCAL', 'PASCALS', 'KPA', 'BAR') THEN 'unit:pressure' END, CASE WHEN json_exists(doc, '$.metrics.light_value') AND (CASE WHEN json_type(doc, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(doc, '$.metrics.light_value') AS DOUBLE) WHEN json_type(doc, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(doc, '$.metrics.light_value')) AS DOUBLE) END) IS NULL THEN 'value:light' WHEN NOT COALESCE(upper(trim(json_extract_string(doc, '$.metrics.light_unit'))), 'LUX') IN ('LUX', 'PPFD', 'UMOL') THEN 'unit:light' END) AS error
FROM docs
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.metrics') = 'OBJECT'
