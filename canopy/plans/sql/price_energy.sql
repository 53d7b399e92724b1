SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp, rate AS rate_mad_kwh,
       energy_footprint_hourly * rate AS cost_mad, energy_footprint_hourly * rate * 0.092 AS cost_eur
FROM (SELECT *,
        CASE WHEN hour(CAST(timestamp AS TIMESTAMP)) >= 23 OR hour(CAST(timestamp AS TIMESTAMP)) <= 6 THEN 0.6792
             WHEN hour(CAST(timestamp AS TIMESTAMP)) BETWEEN 17 AND 21
                  AND month(CAST(timestamp AS TIMESTAMP)) IN (12, 1, 2) THEN 1.4691
             ELSE 1.0542 END AS rate
      FROM telemetry_wide)
