SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS hour, farm_id, rack_id, spectral_recipe_id,
       AVG(light_intensity_ppfd) AS avg_ppfd, AVG(light_ratio_red_blue) AS avg_ratio_rb,
       AVG(photosynthetic_rate_max) AS avg_assimilation, AVG(chlorophyll_index_spad) AS avg_spad,
       AVG(anthocyanin_index) AS avg_anthocyanin, AVG(stomatal_conductance) AS avg_conductance,
       AVG(air_temp_internal) AS avg_temp,
       CASE WHEN STDDEV_POP(light_intensity_ppfd) * STDDEV_POP(photosynthetic_rate_max) = 0 THEN NULL
            ELSE COVAR_POP(light_intensity_ppfd, photosynthetic_rate_max)
                 / (STDDEV_POP(light_intensity_ppfd) * STDDEV_POP(photosynthetic_rate_max)) END AS corr_ppfd_assimilation,
       MAX(tip_burn_risk) AS max_tip_burn
FROM telemetry_wide WHERE data_integrity_flag = 0 GROUP BY ALL
