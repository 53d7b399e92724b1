WITH f AS (SELECT TRY_CAST(payload AS JSON) AS doc FROM feed_payloads WHERE category = 'food_prices' AND status = 'success' AND payload IS NOT NULL AND TRY_CAST(payload AS JSON) IS NOT NULL),
e AS (SELECT unnest(json_extract(doc, '$.data[*]')) AS d FROM f),
p AS (SELECT d ->> 'commodity' AS commodity, d ->> 'country' AS country, CAST(d ->> 'price' AS DOUBLE) AS price
      FROM e WHERE d ->> 'price' IS NOT NULL),
c AS (SELECT commodity, country, AVG(price) AS p FROM p GROUP BY ALL),
g AS (
  SELECT commodity, CAST(COUNT(*) AS INTEGER) AS countries,
         arg_min(country, (p, country)) AS min_country, MIN(p) AS min_price,
         arg_min(country, (-p, country)) AS max_country, MAX(p) AS max_price,
         MAX(p) FILTER (WHERE country = 'FR') AS fr, MAX(p) FILTER (WHERE country = 'MA') AS ma
  FROM c GROUP BY commodity HAVING COUNT(*) >= 2)
SELECT commodity, countries, min_country, min_price, max_country, max_price, max_price - min_price AS spread,
       ROUND(100 * (max_price - min_price) / min_price, 1) AS spread_pct,
       ROUND(100 * (max_price - min_price) / min_price, 1) > 50 AS opportunity,
       CASE WHEN ma <> 0 THEN fr / ma END AS export_ratio, CASE WHEN ma <> 0 THEN fr / ma END > 5 AS export_flag
FROM g
