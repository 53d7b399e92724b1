SELECT CASE WHEN hour(CAST(timestamp AS TIMESTAMP)) BETWEEN 6 AND 9 THEN 'morning'
            WHEN hour(CAST(timestamp AS TIMESTAMP)) BETWEEN 10 AND 14 THEN 'midday'
            WHEN hour(CAST(timestamp AS TIMESTAMP)) BETWEEN 15 AND 18 THEN 'afternoon'
            ELSE 'night' END AS daypart,
       AVG(ext_solar_radiation) AS avg_radiation, COUNT(*) AS readings
FROM telemetry_wide WHERE ext_solar_radiation > 0 GROUP BY 1
