-- Windows close when the watermark (largest valid event time minus 10 s) passes their end.
WITH starts AS (
    SELECT v.*, make_timestamp((epoch_us(v.event_time) // 300000000) * 300000000 - k * 300000000) AS window_start
    FROM valid v, (SELECT 0 AS k UNION ALL SELECT 1) ks
    WHERE v.event_time IS NOT NULL
)
SELECT area, operator, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS readings,
       count(DISTINCT tower_id) AS towers, avg(signal_strength) AS avg_signal, min(signal_strength) AS min_signal
FROM starts
WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
GROUP BY ALL
