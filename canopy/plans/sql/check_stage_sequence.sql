WITH d AS (
  SELECT DISTINCT batch_id, module_id, timestamp, growth_stage,
         CASE growth_stage WHEN 'Semis' THEN 1 WHEN 'Végétatif' THEN 2 WHEN 'Bouton' THEN 3
                           WHEN 'Récolte' THEN 4 END AS stage_no
  FROM telemetry_wide WHERE growth_stage IN ('Semis', 'Végétatif', 'Bouton', 'Récolte')),
l AS (
  SELECT *, LAG(stage_no) OVER w AS prev_no, LAG(growth_stage) OVER w AS previous_stage
  FROM d WINDOW w AS (PARTITION BY batch_id, module_id ORDER BY timestamp, stage_no))
SELECT batch_id, module_id, CAST(timestamp AS TIMESTAMP) AS timestamp, growth_stage, previous_stage,
       CASE WHEN stage_no < prev_no THEN 'BACKWARD' ELSE 'SKIP' END AS issue
FROM l WHERE stage_no < prev_no OR stage_no > prev_no + 1
