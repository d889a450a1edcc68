WITH arrivals AS (
    SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) AS window_end,
           max(event_time) OVER (ORDER BY published_at, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
    FROM valid
)
SELECT a.area, a.operator, a.window_start, a.window_end,
       count(DISTINCT a.tower_id) FILTER (WHERE NOT coalesce(a.window_end <= watermark, false)) AS live_towers,
       any_value(o.affected_towers) AS affected_towers,
       count(*) FILTER (WHERE a.window_end <= watermark) AS late_readings,
       any_value(o.avg_signal) AS avg_signal, any_value(o.avg_drop_rate) AS avg_drop_rate,
       CASE WHEN live_towers < 3 THEN 'MISSED' WHEN late_readings > 0 THEN 'CHANGED' ELSE 'UNCHANGED' END AS revision
FROM arrivals a JOIN outages o ON a.area IS NOT DISTINCT FROM o.area AND a.operator IS NOT DISTINCT FROM o.operator
    AND a.window_start = o.window_start
WHERE a.degraded
GROUP BY a.area, a.operator, a.window_start, a.window_end
