WITH s AS (
  SELECT recipe_id, trim(plant_type) AS p, CASE WHEN last_optimized IS NULL THEN 'initial' ELSE 'optimised' END AS type, unnest(stages) AS s
  FROM recipe_documents),
m AS (
  SELECT upper(p[1]) || lower(p[2:]) AS plant, type, COUNT(DISTINCT recipe_id) AS recipes, AVG(s.temperature.optimal) AS t, AVG(s.ec.optimal) AS e,
         AVG(s.dli.optimal) AS d,
         AVG(0.6 * (100 - 1.5 * (s.temperature.optimal - 24) ** 2) + 0.4 * (100 - 5 * (s.ec.optimal - 1.8) ** 2) - 2.5 * s.dli.optimal) AS score
  FROM s GROUP BY ALL)
SELECT m.plant || ' (' || m.type || ')' AS label, m.recipes, m.t AS mean_temperature, m.e AS mean_ec, m.d AS mean_dli, m.score AS mean_score,
       m.score - i.score AS score_gain, CAST(row_number() OVER (ORDER BY m.score DESC NULLS LAST, label) AS INTEGER) AS rank
FROM m LEFT JOIN m i ON i.plant = m.plant AND i.type = 'initial'
