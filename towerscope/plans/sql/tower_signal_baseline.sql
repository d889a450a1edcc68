WITH RECURSIVE ordered AS (
    SELECT "partition", "offset", tower_id, event_time, signal_strength,
           row_number() OVER (PARTITION BY tower_id ORDER BY event_time, "partition", "offset") AS n
    FROM valid WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
), chain(tower_id, n, baseline_before, baseline_after) AS (
    SELECT tower_id, n, NULL::DOUBLE, signal_strength FROM ordered WHERE n = 1
    UNION ALL
    SELECT o.tower_id, o.n, c.baseline_after, 0.9 * c.baseline_after + 0.1 * o.signal_strength
    FROM chain c JOIN ordered o ON o.tower_id = c.tower_id AND o.n = c.n + 1
)
SELECT o."partition", o."offset", o.tower_id, o.event_time, o.signal_strength, c.baseline_before, c.baseline_after,
       o.signal_strength - c.baseline_before AS deviation,
       coalesce(o.signal_strength - c.baseline_before < -15, false) AS flagged
FROM ordered o JOIN chain c USING (tower_id, n)
