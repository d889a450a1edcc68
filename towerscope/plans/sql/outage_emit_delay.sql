WITH arrivals AS (
    SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) AS window_end,
           max(event_time) OVER (ORDER BY published_at, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
    FROM valid
),
live AS (
    SELECT area, operator, window_start, window_end FROM arrivals
    WHERE degraded AND event_time IS NOT NULL AND NOT coalesce(window_end <= watermark, false)
    GROUP BY ALL HAVING count(DISTINCT tower_id) >= 3
),
published AS (
    SELECT e.window_end, min(v.published_at) AS published_at
    FROM (SELECT DISTINCT window_end FROM live) e JOIN valid v ON v.event_time >= e.window_end + INTERVAL 10 SECOND
    GROUP BY e.window_end
)
SELECT area, operator, window_start, window_end, published_at,
       (epoch_us(published_at) - epoch_us(window_end)) / 1e6 AS delay_seconds,
       greatest(CAST(floor((epoch_us(published_at) - epoch_us(window_end)) / 5e6) AS BIGINT), 0) AS refreshes_missed
FROM live JOIN published USING (window_end)
