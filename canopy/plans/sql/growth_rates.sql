WITH l AS (
  SELECT farm_id, module_id, batch_id, timestamp, lineage_uuid, fresh_biomass_est AS b1,
         leaf_area_index_lai AS lai,
         LAG(fresh_biomass_est) OVER w AS b0, LAG(timestamp) OVER w AS t0
  FROM telemetry_wide
  WINDOW w AS (PARTITION BY farm_id, module_id, batch_id ORDER BY timestamp, lineage_uuid)),
d AS (SELECT *, (epoch_us(timestamp) - epoch_us(t0)) / 86400e6 AS days FROM l)
SELECT farm_id, module_id, batch_id, CAST(timestamp AS TIMESTAMP) AS timestamp, lineage_uuid,
       CASE WHEN t0 IS NULL OR b0 IS NULL OR b1 IS NULL THEN NULL
            WHEN b0 <= 0 OR b1 <= 0 OR days <= 0 THEN 0.0
            ELSE (ln(b1) - ln(b0)) / days END AS rgr,
       CASE WHEN t0 IS NULL OR b0 IS NULL OR b1 IS NULL OR lai IS NULL THEN NULL
            WHEN lai <= 0 OR days <= 0 THEN 0.0
            ELSE (b1 - b0) / (lai * days) END AS nar
FROM d
