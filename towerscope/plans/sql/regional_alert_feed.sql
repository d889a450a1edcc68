SELECT "partition", "offset", tower_id, operator, lat, lon, area, ts, event_time, signal_strength, latency_ms,
       connected_users, call_drop_rate, alert_type, NULL::TIMESTAMP AS window_start, NULL::TIMESTAMP AS window_end,
       NULL::BIGINT AS affected_towers, NULL::DOUBLE AS avg_signal, NULL::DOUBLE AS avg_drop_rate
FROM alerts
UNION ALL
SELECT NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, operator, NULL::DOUBLE, NULL::DOUBLE, area, NULL::VARCHAR,
       NULL::TIMESTAMP, NULL::DOUBLE, NULL::DOUBLE, NULL::INTEGER, NULL::DOUBLE, alert_type, window_start,
       window_end, affected_towers, avg_signal, avg_drop_rate
FROM outages
WHERE window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
