WITH q AS (
    SELECT operator, CAST(event_time AS DATE) AS day, count(*) AS records,
           count(*) FILTER (WHERE route = 'valid') AS readings,
           count(*) FILTER (WHERE route = 'dead_letter') AS dead_letters
    FROM routed WHERE event_time IS NOT NULL GROUP BY ALL
), a AS (
    SELECT operator, CAST(event_time AS DATE) AS day, count(*) FILTER (WHERE alerted) AS alert_readings
    FROM valid WHERE event_time IS NOT NULL GROUP BY ALL
), o AS (
    SELECT operator, CAST(window_start AS DATE) AS day, count(*) AS outage_windows FROM outages GROUP BY ALL
), w AS (
    SELECT operator, CAST(event_time AS DATE) AS day, count(*) AS weather_related_alerts
    FROM enriched_flat WHERE weather_impact IN ('MEDIUM', 'HIGH') GROUP BY ALL
)
SELECT q.operator, q.day, q.records, q.readings, q.dead_letters, q.dead_letters * 100.0 / q.records AS dead_letter_pct,
       coalesce(a.alert_readings, 0) AS alert_readings,
       CASE WHEN q.readings > 0 THEN coalesce(a.alert_readings, 0) * 100.0 / q.readings END AS alert_pct,
       coalesce(o.outage_windows, 0) AS outage_windows, coalesce(w.weather_related_alerts, 0) AS weather_related_alerts
FROM q
LEFT JOIN a ON a.operator IS NOT DISTINCT FROM q.operator AND a.day = q.day
LEFT JOIN o ON o.operator IS NOT DISTINCT FROM q.operator AND o.day = q.day
LEFT JOIN w ON w.operator IS NOT DISTINCT FROM q.operator AND w.day = q.day
