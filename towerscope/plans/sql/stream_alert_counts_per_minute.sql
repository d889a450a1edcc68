-- Windows close when the watermark (largest valid event time minus 10 s) passes their end.
SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
       alert_type, count(*) AS alerts, count(DISTINCT tower_id) AS towers
FROM alerts
WHERE event_time IS NOT NULL
  AND make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000)
      <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
GROUP BY ALL
