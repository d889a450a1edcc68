SELECT tower_id, CAST(event_time AS DATE) AS day, count(*) AS readings, min(signal_strength) AS min_signal,
       CAST(sum(CAST(signal_strength AS DECIMAL(38, 6))) AS DOUBLE) / count(signal_strength) AS avg_signal,
       CAST(sum(CAST(latency_ms AS DECIMAL(38, 6))) AS DOUBLE) / count(latency_ms) AS avg_latency,
       max(latency_ms) AS max_latency,
       CAST(sum(CAST(call_drop_rate AS DECIMAL(38, 8))) AS DOUBLE) / count(call_drop_rate) AS avg_drop_rate,
       max(connected_users) AS max_users, count(*) FILTER (WHERE alerted) AS alert_readings,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
