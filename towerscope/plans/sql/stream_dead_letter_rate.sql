-- Windows close when the watermark (largest event time minus 10 s) passes their end.
SELECT window_start, window_end, count(*) AS rows, count(*) FILTER (WHERE route = 'valid') AS valid,
       count(*) FILTER (WHERE route = 'dead_letter') AS dead_letter,
       count(*) FILTER (WHERE route = 'unclassified') AS unclassified,
       (count(*) FILTER (WHERE route = 'dead_letter')) * 100.0 / count(*) AS dead_letter_pct
FROM (
    SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) AS window_end
    FROM routed WHERE event_time IS NOT NULL
)
WHERE window_end <= (SELECT max(event_time) FROM routed) - INTERVAL 10 SECOND
GROUP BY ALL
