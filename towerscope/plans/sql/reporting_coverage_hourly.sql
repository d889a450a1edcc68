WITH span AS (
    SELECT date_trunc('hour', min(event_time)) AS h0, date_trunc('hour', max(event_time)) AS h1
    FROM valid WHERE event_time IS NOT NULL
), hours AS (
    SELECT unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span
), inv AS (
    SELECT DISTINCT area, operator, tower_id FROM clean_towers WHERE tower_id IS NOT NULL
), groups AS (
    SELECT area, operator, count(*) AS inventory_towers FROM inv GROUP BY ALL
), seen AS (
    SELECT DISTINCT tower_id, date_trunc('hour', event_time) AS hour FROM valid
    WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
), rep AS (
    SELECT i.area, i.operator, s.hour, count(DISTINCT i.tower_id) AS reporting_towers
    FROM inv i JOIN seen s USING (tower_id) GROUP BY ALL
)
SELECT g.area, g.operator, h.hour, g.inventory_towers, coalesce(r.reporting_towers, 0) AS reporting_towers,
       coalesce(r.reporting_towers, 0) * 100.0 / g.inventory_towers AS coverage_pct
FROM groups g CROSS JOIN hours h
LEFT JOIN rep r ON r.area IS NOT DISTINCT FROM g.area AND r.operator IS NOT DISTINCT FROM g.operator AND r.hour = h.hour
