SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp,
       CASE WHEN COALESCE(health_score, 0.5) > 0.85 THEN 'PREMIUM'
            WHEN COALESCE(health_score, 0.5) > 0.60 THEN 'STANDARD' ELSE 'REJECT' END AS grade
FROM telemetry_wide
