SELECT operator, hour, reason, count(*) AS rows
FROM (
    SELECT operator, date_trunc('hour', event_time) AS hour, 'signal_below_range' AS reason FROM routed WHERE route = 'dead_letter' AND signal_strength < -120
    UNION ALL SELECT operator, date_trunc('hour', event_time), 'signal_above_range' FROM routed WHERE route = 'dead_letter' AND signal_strength > 0
    UNION ALL SELECT operator, date_trunc('hour', event_time), 'latency_not_positive' FROM routed WHERE route = 'dead_letter' AND latency_ms <= 0
    UNION ALL SELECT operator, date_trunc('hour', event_time), 'users_negative' FROM routed WHERE route = 'dead_letter' AND connected_users < 0
)
GROUP BY ALL
