SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp, hits::INTEGER AS hits,
       CASE WHEN hits >= 1 THEN 1 ELSE 0 END AS data_integrity_flag,
       LEAST(1.0, 0.5 * hits) AS anomaly_confidence_score
FROM (SELECT lineage_uuid, timestamp,
        COALESCE((abs(air_temp_internal - 24) / 3.5 > 3)::INT, 0)
      + COALESCE((abs(air_humidity - 60) / 15 > 3)::INT, 0)
      + COALESCE((abs(nutrient_solution_ec - 1.8) / 0.4 > 3)::INT, 0)
      + COALESCE((abs(water_ph - 6) / 0.5 > 3)::INT, 0) AS hits
      FROM telemetry_wide)
