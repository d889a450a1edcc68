SELECT "partition", "offset", published_at, tower_id, operator, radio, lat, lon, area, ts, event_time,
       signal_strength, latency_ms, connected_users, call_drop_rate, is_peak_hour, is_anomaly, corrupt
FROM (
    SELECT *, row_number() OVER (PARTITION BY tower_id, event_time ORDER BY published_at, "partition", "offset") AS rn
    FROM decoded WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
