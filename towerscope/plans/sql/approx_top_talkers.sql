SELECT tower_id, count(*) AS messages_est, count(*)::DOUBLE / (SELECT count(*) FROM decoded WHERE tower_id IS NOT NULL) AS share_est
FROM decoded WHERE tower_id IS NOT NULL GROUP BY tower_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM decoded WHERE tower_id IS NOT NULL)
