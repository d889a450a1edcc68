-- The nearest working tower of the operator that covers each degraded place of an outage.
WITH windowed AS (
    SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start FROM valid WHERE event_time IS NOT NULL
),
places AS (
    SELECT DISTINCT w.area, w.operator, w.window_start, w.lat, w.lon
    FROM windowed w JOIN outages o ON o.area IS NOT DISTINCT FROM w.area AND o.operator IS NOT DISTINCT FROM w.operator
         AND o.window_start = w.window_start
    WHERE w.degraded AND w.lat <> 0 AND w.lon <> 0
),
working AS (
    SELECT tower_id, window_start FROM windowed WHERE tower_id IS NOT NULL GROUP BY ALL HAVING NOT bool_or(degraded)
),
covering AS (
    SELECT p.*, c.tower_id,
           2 * 6371000.0 * asin(sqrt(pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2))) AS distance_m
    FROM places p JOIN working w ON w.window_start = p.window_start
    JOIN clean_towers c ON c.tower_id = w.tower_id AND c.operator = p.operator
    WHERE distance_m <= c."range"
),
nearest AS (
    SELECT * FROM covering
    QUALIFY row_number() OVER (PARTITION BY area, operator, window_start, lat, lon ORDER BY distance_m, tower_id) = 1
)
SELECT p.*, n.tower_id AS backup_tower_id, n.distance_m
FROM places p LEFT JOIN nearest n ON n.area IS NOT DISTINCT FROM p.area AND n.operator = p.operator
     AND n.window_start = p.window_start AND n.lat = p.lat AND n.lon = p.lon
