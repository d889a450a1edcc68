SELECT tower_id, count(*) AS readings, count(*) FILTER (WHERE alerted) AS alert_readings,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> alerted) AS transitions
FROM (
    SELECT tower_id, alerted,
           lag(alerted) OVER (PARTITION BY tower_id ORDER BY event_time, "partition", "offset") AS prev
    FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
) GROUP BY tower_id
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> alerted) >= 10
