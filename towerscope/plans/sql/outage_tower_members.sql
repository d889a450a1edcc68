SELECT o.area, o.operator, o.window_start, v.tower_id, count(*) AS readings, min(v.signal_strength) AS min_signal
FROM outages o
JOIN valid v ON v.area IS NOT DISTINCT FROM o.area AND v.operator IS NOT DISTINCT FROM o.operator
            AND v.event_time >= o.window_start AND v.event_time < o.window_end
WHERE v.degraded AND v.tower_id IS NOT NULL
GROUP BY ALL
