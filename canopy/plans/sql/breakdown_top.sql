SELECT value, readings, avg_temp, avg_health,
       CAST(ROW_NUMBER() OVER (ORDER BY readings DESC, value ASC) AS INTEGER) AS rank
FROM (SELECT species_variety AS value, COUNT(*) AS readings, AVG(air_temp_internal) AS avg_temp,
             AVG(health_score) AS avg_health
      FROM telemetry_wide GROUP BY species_variety)
ORDER BY readings DESC, value ASC LIMIT 20
