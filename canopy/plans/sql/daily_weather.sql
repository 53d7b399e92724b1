WITH f AS (SELECT fetch_id, location_id, source, fetched_at, TRY_CAST(payload AS JSON) AS doc FROM feed_payloads
           WHERE category = 'weather' AND status = 'success' AND payload IS NOT NULL),
d AS (SELECT fetch_id, location_id, source, fetched_at, doc->'daily' AS daily,
             unnest(range(CAST(coalesce(json_array_length(doc->'daily'->'time'), 0) AS BIGINT))) AS i FROM f WHERE doc IS NOT NULL),
e AS (SELECT *, TRY_CAST(daily->'time'->>i AS DATE) AS day FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY location_id, day ORDER BY fetched_at DESC, fetch_id DESC, i DESC) AS n FROM e WHERE day IS NOT NULL)
SELECT location_id, day, TRY_CAST(daily->'temperature_2m_max'->>i AS DOUBLE) AS temp_max_c,
       TRY_CAST(daily->'temperature_2m_min'->>i AS DOUBLE) AS temp_min_c, fetch_id, source
FROM k WHERE n = 1
