SELECT *, avg_signal - prev_avg_signal AS change FROM (
    SELECT tower_id, hour, readings, avg_signal,
           lag(hour) OVER (PARTITION BY tower_id ORDER BY hour) AS prev_hour,
           lag(avg_signal) OVER (PARTITION BY tower_id ORDER BY hour) AS prev_avg_signal
    FROM (
        SELECT tower_id, date_trunc('hour', event_time) AS hour, count(*) AS readings, avg(signal_strength) AS avg_signal
        FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    )
)
