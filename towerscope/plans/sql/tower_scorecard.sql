WITH members AS (
    SELECT DISTINCT o.area, o.operator, o.window_start, v.tower_id
    FROM outages o
    JOIN valid v ON v.area IS NOT DISTINCT FROM o.area AND v.operator IS NOT DISTINCT FROM o.operator
                AND v.event_time >= o.window_start AND v.event_time < o.window_end
    WHERE v.degraded AND v.tower_id IS NOT NULL
), t AS (
    SELECT tower_id,
           max(25.0 * CASE radio WHEN 'LTE' THEN 4 WHEN 'UMTS' THEN 3 WHEN 'GSM' THEN 2 ELSE 1 END)::DOUBLE AS health_score
    FROM clean_towers WHERE tower_id IS NOT NULL GROUP BY tower_id
), obs AS (
    SELECT tower_id, count(*) AS readings, count(*) FILTER (WHERE alerted) AS alert_readings
    FROM valid WHERE tower_id IS NOT NULL GROUP BY tower_id
), inv AS (
    SELECT tower_id, count(*) AS outage_windows FROM members GROUP BY tower_id
)
SELECT t.tower_id, t.health_score, coalesce(obs.readings, 0) AS readings,
       coalesce(obs.alert_readings, 0) AS alert_readings,
       CASE WHEN coalesce(obs.readings, 0) > 0 THEN obs.alert_readings::DOUBLE / obs.readings END AS alert_rate,
       coalesce(inv.outage_windows, 0) AS outage_windows
FROM t LEFT JOIN obs USING (tower_id) LEFT JOIN inv USING (tower_id)
