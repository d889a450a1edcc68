SELECT "partition", "offset", published_at, tower_id, operator, radio, lat, lon, area, ts, event_time,
       signal_strength, latency_ms, connected_users, call_drop_rate, is_peak_hour, is_anomaly, corrupt
FROM decoded
