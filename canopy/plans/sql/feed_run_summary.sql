SELECT category, COUNT(*) FILTER (WHERE status = 'success') AS successes,
       COUNT(*) FILTER (WHERE status <> 'success') AS failures,
       ROUND(100.0 * COUNT(*) FILTER (WHERE status = 'success') / COUNT(*), 1) AS success_pct,
       COALESCE(list_sort(list_distinct(list(source) FILTER (WHERE status <> 'success'))), []) AS failed_sources
FROM feed_payloads GROUP BY category
