SELECT v."partition", v."offset", v.tower_id, v.operator, v.area, v.lat, v.lon
FROM valid v
WHERE v.tower_id IN (SELECT tower_id FROM clean_towers)
  AND NOT EXISTS (
      SELECT 1 FROM clean_towers c
      WHERE c.tower_id = v.tower_id AND c.operator IS NOT DISTINCT FROM v.operator
        AND c.area IS NOT DISTINCT FROM v.area AND c.lat IS NOT DISTINCT FROM v.lat
        AND c.lon IS NOT DISTINCT FROM v.lon)
