WITH g AS (SELECT DISTINCT species_variety FROM recipe_targets),
t AS (SELECT ROUND(18 + 0.1 * i, 1) AS t FROM range(0, 101) r(i)),
e AS (SELECT ROUND(1.2 + 0.1 * i, 1) AS e FROM range(0, 14) r(i)),
d AS (SELECT ROUND(10 + 0.1 * i, 1) AS d FROM range(0, 101) r(i)),
grid AS (SELECT t, e, d, 0.6 * (100 - 1.5 * (t - 24) * (t - 24)) + 0.4 * (100 - 5 * (e - 1.8) * (e - 1.8))
                      - 2.5 * d AS score FROM t, e, d),
best AS (SELECT * FROM grid ORDER BY score DESC, t, e, d LIMIT 1)
SELECT g.species_variety, best.t AS opt_temp, best.e AS opt_ec, best.d AS opt_dli, ROUND(best.score, 6) AS score
FROM g, best
