SELECT sale_date, SUM(revenue_usd) AS revenue_usd, SUM(cogs_usd) AS cogs_usd,
       SUM(gross_margin_usd) AS gross_margin_usd, SUM(ebitda_usd) AS ebitda_usd,
       SUM(plants_harvested)::BIGINT AS plants_harvested,
       AVG(yield_kg_m2_year) AS avg_yield_kg_m2_year, AVG(cost_per_kg_usd) AS avg_cost_per_kg_usd
FROM finance_entries GROUP BY sale_date
