SELECT lat, lon, count(*) AS alerts, count(DISTINCT tower_id) AS towers, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM located_alerts GROUP BY lat, lon
