SELECT module_id, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day,
       SUM(light_intensity_ppfd) * 30 / 1e6 AS dli_sum,
       AVG(light_intensity_ppfd) * 16 * 3600 / 1e6 AS dli_mean, COUNT(*) AS readings
FROM telemetry_wide GROUP BY ALL
