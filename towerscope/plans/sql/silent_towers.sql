SELECT DISTINCT * FROM clean_towers
WHERE tower_id NOT IN (SELECT tower_id FROM valid WHERE tower_id IS NOT NULL)
