SELECT commit_id, committed_at AT TIME ZONE 'UTC' AS committed_at, tower_id, operator, radio, lat, lon, area, ts,
       event_time, signal_strength, latency_ms, connected_users, call_drop_rate, is_peak_hour, is_anomaly, firmware
FROM archive_timed
