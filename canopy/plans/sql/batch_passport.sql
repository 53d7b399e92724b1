WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY farm_id, parcel_id, rack_id, level_index, module_id, timestamp
                               ORDER BY lineage_uuid DESC) AS v FROM telemetry_wide),
r AS (SELECT * FROM versions WHERE v = 1 AND data_integrity_flag = 0),
last AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY timestamp DESC, lineage_uuid DESC) AS k FROM r),
g AS (SELECT batch_id, predicted_quality_grade, health_score_input,
             row_number() OVER (PARTITION BY batch_id ORDER BY timestamp DESC, health_score_input DESC, predicted_quality_grade DESC) AS k
      FROM quality_grades),
means AS (SELECT batch_id, COUNT(*) AS records, AVG(air_temp_internal) AS avg_temperature_c, AVG(water_recycled_rate) AS water_recycled_rate,
                 AVG(renewable_energy_pct) AS renewable_energy_pct, AVG(carbon_footprint_per_kg) AS carbon_footprint_per_kg
          FROM r GROUP BY batch_id)
SELECT l.batch_id, l.farm_id, l.species_variety, CAST(l.timestamp AS DATE) - CAST(l.days_since_planting AS INTEGER) AS planted_on,
       l.expected_harvest_date AS harvest_on, m.records, m.avg_temperature_c, m.water_recycled_rate, m.renewable_energy_pct,
       m.carbon_footprint_per_kg, g.predicted_quality_grade AS quality_grade, g.health_score_input AS quality_score
FROM last l JOIN means m ON m.batch_id = l.batch_id LEFT JOIN g ON g.batch_id = l.batch_id AND g.k = 1
WHERE l.k = 1
