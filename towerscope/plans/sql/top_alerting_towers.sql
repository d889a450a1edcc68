SELECT * FROM (
    SELECT operator, day, tower_id, alerts, CAST(rank() OVER (PARTITION BY operator, day ORDER BY alerts DESC) AS INTEGER) AS rank
    FROM (
        SELECT operator, CAST(event_time AS DATE) AS day, tower_id, count(*) AS alerts
        FROM alerts WHERE operator IS NOT NULL AND tower_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    )
) WHERE rank <= 10
