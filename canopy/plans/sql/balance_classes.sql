WITH c AS (SELECT quality_grade_prediction AS label, COUNT(*) AS n_class FROM telemetry_wide
           WHERE quality_grade_prediction IS NOT NULL GROUP BY 1)
SELECT label, n_class, MAX(n_class) OVER () AS n_after,
       SUM(n_class) OVER () / (COUNT(*) OVER () * n_class) AS weight
FROM c
