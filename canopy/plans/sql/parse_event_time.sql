WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.raw'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs)
SELECT partition_id, offset_id, CASE WHEN json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract(doc, '$.timestamp') AS DECIMAL(24,6)) * 1000000 AS BIGINT)) WHEN json_type(doc, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.timestamp'), '[0-9]+') THEN epoch_ms(TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT)) WHEN json_type(doc, '$.timestamp') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.timestamp')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_ts, (CASE WHEN json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract(doc, '$.timestamp') AS DECIMAL(24,6)) * 1000000 AS BIGINT)) WHEN json_type(doc, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.timestamp'), '[0-9]+') THEN epoch_ms(TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT)) WHEN json_type(doc, '$.timestamp') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.timestamp')) AS TIMESTAMPTZ) AS TIMESTAMP) END) IS NOT NULL AS ok
FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_exists(doc, '$.timestamp')
