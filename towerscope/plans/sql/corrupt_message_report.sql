SELECT * FROM (
    SELECT "partition", date_trunc('hour', published_at) AS hour, count(*) AS records,
           count(*) FILTER (WHERE corrupt) AS corrupt,
           count(*) FILTER (WHERE NOT corrupt AND event_time IS NULL) AS no_event_time,
           count(*) FILTER (WHERE NOT corrupt AND tower_id IS NULL) AS no_tower_id,
           min("offset") FILTER (WHERE corrupt) AS example_offset
    FROM decoded GROUP BY ALL
) WHERE corrupt + no_event_time + no_tower_id > 0
