SELECT "partition", "offset", tower_id, area, operator, event_time, published_at,
       make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start, watermark,
       degraded AS counts_toward_outage
FROM (
    SELECT *, max(event_time) OVER (ORDER BY published_at, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
    FROM valid
)
WHERE event_time IS NOT NULL
  AND make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) <= watermark
