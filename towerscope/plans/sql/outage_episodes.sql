WITH marked AS (
    SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY area, operator ORDER BY window_start) = window_start
                   THEN 0 ELSE 1 END AS new_episode
    FROM outages
), numbered AS (
    SELECT *, sum(new_episode) OVER (PARTITION BY area, operator ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
)
SELECT area, operator, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       max(affected_towers) AS max_affected_towers, min(avg_signal) AS min_avg_signal
FROM numbered GROUP BY area, operator, episode
