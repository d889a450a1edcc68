SELECT * FROM (
    SELECT operator,
           CAST(row_number() OVER (PARTITION BY operator ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS recency,
           "partition", "offset", tower_id, area, event_time, alert_type, signal_strength, latency_ms,
           connected_users, call_drop_rate
    FROM alerts WHERE event_time IS NOT NULL AND operator IS NOT NULL
) WHERE recency <= 50
