SELECT recipe_id, species_variety, growth_stage, version, is_active, target_temp_day, target_ph,
       target_ec, validation_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recipe_id, species_variety, growth_stage
                                   ORDER BY version DESC) AS rn FROM recipe_targets)
WHERE rn = 1
