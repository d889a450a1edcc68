SELECT commit_id, committed_at AT TIME ZONE 'UTC' AS committed_at, tower_id, operator, radio, lat, lon, area, ts,
       signal_strength, latency_ms, connected_users, call_drop_rate, is_peak_hour, is_anomaly, firmware
FROM event_archive
WHERE commit_id <= (
    SELECT list_sort(list(DISTINCT commit_id))[(count(DISTINCT commit_id) + 1) // 2] FROM event_archive
)
