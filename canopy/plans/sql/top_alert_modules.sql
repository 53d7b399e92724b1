SELECT module_id, alerts, CAST(ROW_NUMBER() OVER (ORDER BY alerts DESC, module_id) AS INTEGER) AS rank
FROM (SELECT module_id, COUNT(*) AS alerts
      FROM (SELECT DISTINCT ON (alert_id) * FROM alert_events) GROUP BY module_id)
ORDER BY alerts DESC, module_id LIMIT 10
