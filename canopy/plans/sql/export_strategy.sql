WITH f AS (SELECT TRY_CAST(payload AS JSON) AS doc FROM feed_payloads WHERE category = 'food_prices' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
e AS (SELECT unnest(json_extract(doc, '$.data[*]')) AS d FROM f),
p AS (SELECT d ->> 'commodity' AS commodity, d ->> 'country' AS country, CAST(d ->> 'price' AS DOUBLE) AS price
      FROM e WHERE d ->> 'price' IS NOT NULL),
g AS (
  SELECT commodity, AVG(price) FILTER (WHERE country = 'MA') AS local_price,
         AVG(price) FILTER (WHERE country = 'FR') AS export_price
  FROM p GROUP BY commodity),
m AS (SELECT *, 0.8 * local_price AS cost, local_price - 0.8 * local_price AS lm,
             export_price - 0.8 * local_price - 2.0 AS em
      FROM g WHERE local_price IS NOT NULL AND export_price IS NOT NULL)
SELECT commodity, local_price, export_price, ROUND(cost, 2) AS cost, ROUND(lm, 2) AS local_margin,
       ROUND(em, 2) AS export_margin, CASE WHEN em > 2 * lm THEN 'export' ELSE 'local' END AS strategy,
       CASE WHEN lm <= 0 THEN 0.0 ELSE ROUND(em / lm, 1) END AS multiplier
FROM m
