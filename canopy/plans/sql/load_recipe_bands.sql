WITH s AS (
  SELECT recipe_id, variety, version, unnest(stages) AS st, unnest(range(len(stages))) AS stage_index
  FROM recipe_documents),
b AS (
  SELECT recipe_id, variety, version, CAST(stage_index AS INTEGER) AS stage_index,
         CASE lower(trim(st.stage))
           WHEN 'germination' THEN 'Semis' WHEN 'seedling' THEN 'Semis' WHEN 'semis' THEN 'Semis'
           WHEN 'vegetative' THEN 'Végétatif' WHEN 'végétatif' THEN 'Végétatif' WHEN 'croissance' THEN 'Végétatif'
           WHEN 'flowering' THEN 'Bouton' WHEN 'bouton' THEN 'Bouton'
           WHEN 'harvest' THEN 'Récolte' WHEN 'récolte' THEN 'Récolte' WHEN 'maturation' THEN 'Récolte'
           ELSE 'Végétatif' END AS stage,
         unnest([{'parameter': 'temperature', 'b': st.temperature}, {'parameter': 'humidity', 'b': st.humidity},
                 {'parameter': 'ec', 'b': st.ec}, {'parameter': 'ph', 'b': st.ph},
                 {'parameter': 'dli', 'b': st.dli}]) AS pb
  FROM s)
SELECT recipe_id, variety, version, stage_index, stage, pb.parameter AS parameter, pb.b.min AS min, pb.b.max AS max,
       pb.b.optimal AS optimal
FROM b WHERE pb.b IS NOT NULL
UNION ALL
SELECT recipe_id, variety, version, NULL, NULL, n.parameter, n.v * 0.8, n.v * 1.2, n.v
FROM (SELECT recipe_id, variety, version,
             unnest([{'parameter': 'n_ppm', 'v': nutrients.n_ppm}, {'parameter': 'p_ppm', 'v': nutrients.p_ppm},
                     {'parameter': 'k_ppm', 'v': nutrients.k_ppm}]) AS n
      FROM recipe_documents)
WHERE n.v IS NOT NULL
