SELECT tower_id, count(*) AS readings, count(DISTINCT operator) AS operators,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM valid
WHERE tower_id IS NOT NULL AND tower_id NOT IN (SELECT tower_id FROM clean_towers WHERE tower_id IS NOT NULL)
GROUP BY tower_id
