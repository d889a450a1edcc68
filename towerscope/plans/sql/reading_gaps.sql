WITH t AS (
    SELECT DISTINCT tower_id, event_time FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
), g AS (
    SELECT tower_id, event_time, lag(event_time) OVER (PARTITION BY tower_id ORDER BY event_time) AS prev FROM t
), gaps AS (
    SELECT tower_id, (epoch_us(event_time) - epoch_us(prev)) / 1e6 AS gap, prev FROM g WHERE prev IS NOT NULL
)
SELECT c.tower_id, c.readings, m.max_gap_seconds, m.gap_start
FROM (SELECT tower_id, count(*) AS readings FROM t GROUP BY tower_id) c
LEFT JOIN (
    SELECT tower_id, max(gap) AS max_gap_seconds, arg_min(prev, (-gap, prev)) AS gap_start FROM gaps GROUP BY tower_id
) m USING (tower_id)
