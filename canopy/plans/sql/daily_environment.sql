WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.raw'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
recs AS (
  SELECT topic, partition_id, offset_id, received_at,
         unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END) AS rec
  FROM docs WHERE doc IS NOT NULL),
fields AS (
  SELECT *, CASE WHEN NOT json_exists(rec, '$.sensor_id') THEN 'sensor_id' WHEN NOT json_exists(rec, '$.timestamp') THEN 'timestamp' WHEN NOT json_exists(rec, '$.metrics') THEN 'metrics' WHEN NOT json_exists(rec, '$.metrics.temperature_value') THEN 'metrics.temperature_value' WHEN NOT json_exists(rec, '$.metrics.humidity_pct') THEN 'metrics.humidity_pct' END AS missing_key, CASE WHEN json_type(rec, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract(rec, '$.timestamp') AS DECIMAL(24,6)) * 1000000 AS BIGINT)) WHEN json_type(rec, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.timestamp'), '[0-9]+') THEN epoch_ms(TRY_CAST(json_extract_string(rec, '$.timestamp') AS BIGINT)) WHEN json_type(rec, '$.timestamp') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(rec, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?') THEN CAST(TRY_CAST(trim(json_extract_string(rec, '$.timestamp')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_ts,
         NOT (COALESCE(upper(trim(json_extract_string(rec, '$.metrics.temperature_unit'))), 'C') IN ('C', 'CELSIUS', 'F', 'FAHRENHEIT') AND COALESCE(upper(trim(json_extract_string(rec, '$.metrics.pressure_unit'))), 'PA') IN ('PA', 'PASCAL', 'PASCALS', 'KPA', 'BAR') AND COALESCE(upper(trim(json_extract_string(rec, '$.metrics.light_unit'))), 'LUX') IN ('LUX', 'PPFD', 'UMOL')) AS bad_unit, ((json_exists(rec, '$.metrics.temperature_value') AND (CASE WHEN json_type(rec, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.temperature_value')) AS DOUBLE) END) IS NULL) OR (json_exists(rec, '$.metrics.humidity_pct') AND (CASE WHEN json_type(rec, '$.metrics.humidity_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.humidity_pct') AS DOUBLE) WHEN json_type(rec, '$.metrics.humidity_pct') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.humidity_pct')) AS DOUBLE) END) IS NULL) OR (json_exists(rec, '$.metrics.co2_ppm') AND (CASE WHEN json_type(rec, '$.metrics.co2_ppm') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.co2_ppm') AS DOUBLE) WHEN json_type(rec, '$.metrics.co2_ppm') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.co2_ppm')) AS DOUBLE) END) IS NULL) OR (json_exists(rec, '$.metrics.light_value') AND (CASE WHEN json_type(rec, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.light_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.light_value')) AS DOUBLE) END) IS NULL) OR (json_exists(rec, '$.metrics.pressure_value') AND (CASE WHEN json_type(rec, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.pressure_value')) AS DOUBLE) END) IS NULL)) AS bad_number
  FROM recs),
valid AS (
  SELECT event_ts, trim(json_extract_string(rec, '$.sensor_id')) AS sensor_id, json_extract_string(rec, '$.facility_id') AS p_facility,
         json_extract_string(rec, '$.zone_id') AS p_zone, json_extract_string(rec, '$.cultivar') AS cultivar, json_extract_string(rec, '$.batch_id') AS batch_id,
         CASE WHEN COALESCE(upper(trim(json_extract_string(rec, '$.metrics.temperature_unit'))), 'C') IN ('C', 'CELSIUS') THEN CASE WHEN json_type(rec, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.temperature_value')) AS DOUBLE) END ELSE (CASE WHEN json_type(rec, '$.metrics.temperature_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.temperature_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.temperature_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.temperature_value')) AS DOUBLE) END - 32) * 5 / 9 END AS t,
         CASE WHEN json_type(rec, '$.metrics.humidity_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.humidity_pct') AS DOUBLE) WHEN json_type(rec, '$.metrics.humidity_pct') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.humidity_pct')) AS DOUBLE) END AS rh,
         COALESCE(CASE WHEN json_type(rec, '$.metrics.co2_ppm') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.co2_ppm') AS DOUBLE) WHEN json_type(rec, '$.metrics.co2_ppm') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.co2_ppm')) AS DOUBLE) END, 400.0) AS co2,
         CASE WHEN COALESCE(upper(trim(json_extract_string(rec, '$.metrics.pressure_unit'))), 'PA') IN ('PA', 'PASCAL', 'PASCALS') THEN COALESCE(CASE WHEN json_type(rec, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.pressure_value')) AS DOUBLE) END, 101325.0) / 1000
              WHEN COALESCE(upper(trim(json_extract_string(rec, '$.metrics.pressure_unit'))), 'PA') = 'KPA' THEN COALESCE(CASE WHEN json_type(rec, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.pressure_value')) AS DOUBLE) END, 101325.0) ELSE COALESCE(CASE WHEN json_type(rec, '$.metrics.pressure_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.pressure_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.pressure_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.pressure_value')) AS DOUBLE) END, 101325.0) * 100 END AS p,
         CASE WHEN COALESCE(upper(trim(json_extract_string(rec, '$.metrics.light_unit'))), 'LUX') = 'LUX' THEN COALESCE(CASE WHEN json_type(rec, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.light_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.light_value')) AS DOUBLE) END, 0.0) * 0.0185 ELSE COALESCE(CASE WHEN json_type(rec, '$.metrics.light_value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(rec, '$.metrics.light_value') AS DOUBLE) WHEN json_type(rec, '$.metrics.light_value') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(rec, '$.metrics.light_value')) AS DOUBLE) END, 0.0) END AS light
  FROM fields
  WHERE missing_key IS NULL AND event_ts IS NOT NULL AND NOT bad_unit AND NOT bad_number),
reg AS (
  SELECT upper(trim(sensor_hardware_id)) AS sensor_key,
         arg_max(farm_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS r_farm,
         arg_max(zone_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS r_zone
  FROM sensor_registry GROUP BY 1),
derived AS (
  SELECT v.*, COALESCE(v.p_facility, reg.r_farm) AS facility_id, COALESCE(v.p_zone, reg.r_zone) AS zone_id,
         GREATEST(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - rh / 100)) AS vpd,
         CASE WHEN rh <= 0 THEN t - 30
              ELSE 243.12 * (17.62 * t / (243.12 + t) + ln(rh / 100))
                   / (17.62 - (17.62 * t / (243.12 + t) + ln(rh / 100))) END AS dew
  FROM valid v LEFT JOIN reg ON reg.sensor_key = upper(v.sensor_id)),
enriched AS (
  SELECT event_ts, epoch_ms(event_ts) AS event_epoch_ms, facility_id, zone_id, cultivar, sensor_id, batch_id,
         ROUND(t, 2) AS temperature_c, ROUND(rh, 2) AS humidity_pct, ROUND(co2, 1) AS co2_ppm,
         ROUND(p, 3) AS pressure_kpa, ROUND(light, 2) AS light_ppfd, ROUND(vpd, 3) AS vpd_kpa,
         ROUND(dew, 2) AS dew_point_c,
         ROUND(LEAST(1, GREATEST(0, 1 - GREATEST(0, abs(t - 24) - 2) / 10 - GREATEST(0, abs(rh - 65) - 5) / 20
                                  - GREATEST(0, abs(co2 - 900) - 100) / 500
                                  - GREATEST(0, abs(vpd - 0.9) - 0.2) / 1.5)), 3) AS growth_score
  FROM derived)
SELECT CAST(event_ts AS DATE) AS day, facility_id,
       AVG(temperature_c) AS avg_temperature_c, MIN(temperature_c) AS min_temperature_c,
       MAX(temperature_c) AS max_temperature_c, AVG(humidity_pct) AS avg_humidity_pct,
       AVG(vpd_kpa) AS avg_vpd_kpa, AVG(co2_ppm) AS avg_co2_ppm, AVG(growth_score) AS avg_growth_score,
       COUNT(*) AS readings
FROM enriched GROUP BY ALL
