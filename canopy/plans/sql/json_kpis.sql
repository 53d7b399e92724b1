SELECT AVG(TRY_CAST(json_extract(TRY_CAST(features_json AS JSON), '$.temperature_avg') AS DOUBLE)) AS avg_temperature,
       AVG(TRY_CAST(json_extract(TRY_CAST(features_json AS JSON), '$.humidity_avg') AS DOUBLE)) AS avg_humidity,
       COUNT(*) AS rows
FROM yield_predictions
WHERE timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00' - INTERVAL 1 HOUR
  AND timestamp <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
