-- The newest valid reading of each tower, with the alert it raises and the weather verdict on it.
SELECT v.tower_id, v."partition", v."offset", v.operator, v.area, v.lat, v.lon, v.event_time, a.alert_type, e.weather_impact,
       CASE e.weather_impact WHEN 'LOW' THEN 'Technical issue — not weather related'
            WHEN 'MEDIUM' THEN 'Weather may be a partial cause' WHEN 'HIGH' THEN 'Weather is the main cause of the issue' END AS conclusion,
       CASE WHEN e.weather_impact IN ('MEDIUM', 'HIGH') THEN 'WEATHER_RELATED' ELSE coalesce(a.alert_type, 'HEALTHY') END AS category,
       CASE category WHEN 'WEATHER_RELATED' THEN 'purple' WHEN 'WEAK_SIGNAL' THEN 'yellow' WHEN 'HIGH_DROP_RATE' THEN 'red'
            WHEN 'HIGH_LATENCY' THEN 'orange' WHEN 'OVERLOADED' THEN 'blue' END AS colour
FROM (SELECT * FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1) v
LEFT JOIN (SELECT DISTINCT "partition", "offset", alert_type FROM alerts) a ON a."partition" = v."partition" AND a."offset" = v."offset"
LEFT JOIN (SELECT DISTINCT "partition", "offset", weather_impact FROM enriched_flat) e ON e."partition" = v."partition" AND e."offset" = v."offset"
