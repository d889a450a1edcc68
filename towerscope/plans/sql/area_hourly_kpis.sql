SELECT area, operator, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       count(DISTINCT tower_id) AS towers,
       CAST(sum(CAST(signal_strength AS DECIMAL(38, 6))) AS DOUBLE) / count(signal_strength) AS avg_signal,
       CAST(sum(CAST(latency_ms AS DECIMAL(38, 6))) AS DOUBLE) / count(latency_ms) AS avg_latency,
       CAST(sum(CAST(call_drop_rate AS DECIMAL(38, 8))) AS DOUBLE) / count(call_drop_rate) AS avg_drop_rate,
       count(*) FILTER (WHERE alerted) AS alert_readings
FROM valid WHERE event_time IS NOT NULL
GROUP BY ALL
