WITH m AS (
  SELECT received_at, nullif(trim(message_key, E' \t\n\r'), '') AS k, TRY_CAST(payload AS JSON) AS doc
  FROM sensor_messages WHERE received_at <= TIMESTAMPTZ '2026-01-31 00:00:00+00'),
r AS (SELECT received_at, unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN CAST(doc AS JSON[]) ELSE [doc] END) AS rec
      FROM m WHERE k IS NULL AND doc IS NOT NULL),
s AS (SELECT received_at, k AS sensor FROM m WHERE k IS NOT NULL
      UNION ALL
      SELECT received_at, coalesce(
        CASE WHEN json_type(rec->'sensor_id') = 'VARCHAR' THEN nullif(trim(rec->>'sensor_id', E' \t\n\r'), '') END,
        CASE WHEN json_type(rec->'sensorId') = 'VARCHAR' THEN nullif(trim(rec->>'sensorId', E' \t\n\r'), '') END,
        CASE WHEN json_type(rec->'hardwareId') = 'VARCHAR' THEN nullif(trim(rec->>'hardwareId', E' \t\n\r'), '') END) FROM r)
SELECT upper(sensor) AS sensor_id, CAST(MAX(received_at) AS TIMESTAMP) AS last_seen,
       CAST(floor(epoch(TIMESTAMPTZ '2026-01-31 00:00:00+00') - epoch(MAX(received_at))) AS BIGINT) AS silence_s
FROM s WHERE sensor IS NOT NULL
GROUP BY 1
HAVING floor(epoch(TIMESTAMPTZ '2026-01-31 00:00:00+00') - epoch(MAX(received_at))) > 300
