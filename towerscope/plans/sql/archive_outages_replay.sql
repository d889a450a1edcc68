SELECT area, operator,
       make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) AS window_end,
       count(DISTINCT tower_id) AS affected_towers, avg(signal_strength) AS avg_signal,
       avg(call_drop_rate) AS avg_drop_rate, 'REGIONAL_OUTAGE' AS alert_type
FROM archive_timed
WHERE event_time IS NOT NULL AND signal_strength BETWEEN -120 AND 0 AND latency_ms > 0 AND connected_users >= 0
  AND (coalesce(signal_strength < -90, false) OR coalesce(call_drop_rate > 0.05, false))
GROUP BY ALL HAVING count(DISTINCT tower_id) >= 3
