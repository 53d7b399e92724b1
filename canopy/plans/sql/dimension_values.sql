SELECT DISTINCT severity AS value FROM alert_events
WHERE severity IS NOT NULL AND severity <> ''
