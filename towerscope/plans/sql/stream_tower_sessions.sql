-- Sessions close when the watermark (largest event time minus 10 s) passes their end.
WITH t AS (
    SELECT tower_id, event_time, alerted FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY tower_id ORDER BY event_time) IS NULL
                     OR event_time - lag(event_time) OVER (PARTITION BY tower_id ORDER BY event_time) >= INTERVAL 15 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM t
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY tower_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
), sessions AS (
    SELECT tower_id, min(event_time) AS session_start, max(event_time) + INTERVAL 15 MINUTE AS session_end,
           count(*) AS readings, count(*) FILTER (WHERE alerted) AS alert_readings
    FROM numbered GROUP BY tower_id, session
)
SELECT * FROM sessions WHERE session_end <= (SELECT max(event_time) FROM t) - INTERVAL 10 SECOND
