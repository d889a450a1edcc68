SELECT operator, area, alert_type, date_trunc('hour', event_time) AS hour, count(*) AS alerts,
       count(DISTINCT tower_id) AS towers
FROM alerts WHERE event_time IS NOT NULL GROUP BY ALL
