WITH marked AS (
    SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY area, operator ORDER BY window_start) = window_start
                   THEN 0 ELSE 1 END AS new_episode
    FROM outages
), numbered AS (
    SELECT *, sum(new_episode) OVER (PARTITION BY area, operator ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
), episodes AS (
    SELECT area, operator, min(window_start) AS episode_start, max(window_end) AS episode_end
    FROM numbered GROUP BY area, operator, episode
), members AS (
    SELECT DISTINCT e.area, e.operator, e.episode_start, e.episode_end, v.tower_id
    FROM episodes e
    JOIN valid v ON v.area IS NOT DISTINCT FROM e.area AND v.operator IS NOT DISTINCT FROM e.operator
                AND v.event_time >= e.episode_start AND v.event_time < e.episode_end
    WHERE v.degraded AND v.tower_id IS NOT NULL
), recovered AS (
    SELECT m.area, m.operator, m.episode_start, m.episode_end, m.tower_id,
           (SELECT min(h.event_time) FROM valid h
            WHERE h.tower_id = m.tower_id AND NOT h.degraded AND h.event_time >= m.episode_end
              AND h.event_time < m.episode_end + INTERVAL 6 HOUR) AS recovered_at
    FROM members m
)
SELECT area, operator, episode_start, episode_end, count(*) AS towers, count(recovered_at) AS recovered_towers,
       max(recovered_at) AS last_recovery,
       CASE WHEN count(recovered_at) = count(*)
            THEN (epoch_us(max(recovered_at)) - epoch_us(episode_end)) / 6e7 END AS recovery_minutes
FROM recovered GROUP BY area, operator, episode_start, episode_end
