SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp,
       GREATEST(0, 0.6108 * exp(17.27 * air_temp_internal / (air_temp_internal + 237.3))
                   * (1 - air_humidity / 100)) AS vpd_kpa,
       CASE WHEN air_humidity <= 0 THEN air_temp_internal - 30
            ELSE 243.12 * (17.62 * air_temp_internal / (243.12 + air_temp_internal) + ln(air_humidity / 100))
                 / (17.62 - (17.62 * air_temp_internal / (243.12 + air_temp_internal) + ln(air_humidity / 100)))
       END AS dew_point_c
FROM telemetry_wide
