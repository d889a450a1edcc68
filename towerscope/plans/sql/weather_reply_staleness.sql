WITH chosen AS (
    SELECT n._row, r.requested_at, r.status,
           row_number() OVER (PARTITION BY n._row ORDER BY r.requested_at DESC, r.request_id DESC) AS rn
    FROM numbered_alerts n
    JOIN parsed_replies r ON r.lat = n.lat AND r.lon = n.lon AND r.requested_at <= n.event_time
)
SELECT e."partition", e."offset", e.tower_id, e.operator, e.area, e.event_time,
       c.requested_at AS reply_requested_at, c.status AS reply_status,
       (epoch_us(e.event_time) - epoch_us(c.requested_at)) / 6e7 AS staleness_minutes,
       e.weather_impact,
       NOT coalesce(c.status = 200, false) OR coalesce((epoch_us(e.event_time) - epoch_us(c.requested_at)) / 6e7 > 240, false) AS stale
FROM enriched_flat e LEFT JOIN (SELECT * FROM chosen WHERE rn = 1) c USING (_row)
