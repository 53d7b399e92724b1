WITH msgs AS (
  SELECT DISTINCT topic, partition_id, offset_id, message_key, received_at, payload
  FROM sensor_messages WHERE topic = 'telemetry.raw'),
docs AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM msgs),
reg AS (
  SELECT upper(trim(sensor_hardware_id)) AS sensor_key,
         arg_max(farm_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS farm_id,
         arg_max(parcel_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS parcel_id,
         arg_max(rack_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS rack_id,
         arg_max(zone_id, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS zone_id,
         arg_max(level_index, (installed_at, farm_id, parcel_id, rack_id, zone_id, level_index)) AS level_index
  FROM sensor_registry GROUP BY 1),
m AS (
  SELECT partition_id, offset_id, json_extract_string(doc, '$.sensor_id') AS sensor_id, json_extract_string(doc, '$.zone_id') AS p_zone
  FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_exists(doc, '$.sensor_id'))
SELECT m.partition_id, m.offset_id, m.sensor_id,
       CASE WHEN reg.sensor_key IS NOT NULL THEN reg.farm_id ELSE 'UNKNOWN' END AS farm_id,
       reg.parcel_id, reg.rack_id, COALESCE(m.p_zone, reg.zone_id) AS zone_id, reg.level_index,
       CASE WHEN reg.sensor_key IS NOT NULL THEN 'FULL' ELSE 'PARTIAL_UNKNOWN_DEVICE' END AS status
FROM m LEFT JOIN reg ON reg.sensor_key = upper(trim(m.sensor_id))
