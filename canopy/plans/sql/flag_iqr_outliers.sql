WITH b AS (
  SELECT farm_id, rack_id, quantile_cont(air_temp_internal, 0.25) AS q1,
         quantile_cont(air_temp_internal, 0.75) AS q3
  FROM telemetry_wide WHERE air_temp_internal IS NOT NULL GROUP BY farm_id, rack_id)
SELECT t.lineage_uuid, t.farm_id, t.rack_id, t.air_temp_internal, b.q1, b.q3,
       t.air_temp_internal < b.q1 - 1.5 * (b.q3 - b.q1) OR t.air_temp_internal > b.q3 + 1.5 * (b.q3 - b.q1) AS outlier
FROM telemetry_wide t JOIN b ON t.farm_id = b.farm_id AND t.rack_id = b.rack_id
WHERE t.air_temp_internal IS NOT NULL
