SELECT lineage_uuid, CAST(timestamp AS TIMESTAMP) AS timestamp,
       100 * (0.05 * light_intensity_ppfd / (1 + 0.05 * light_intensity_ppfd / 800))
           * co2_level_ambient / (co2_level_ambient + 400)
           * exp(-0.5 * pow((air_temp_internal - 25) / 10, 2)) AS photosynthesis,
       GREATEST(0, 10 * vapor_pressure_deficit * (light_intensity_ppfd / 1000)
                   * exp(-vapor_pressure_deficit / 1.5)) AS transpiration,
       0.7 * light_far_red_intensity AS far_red_index
FROM telemetry_wide
