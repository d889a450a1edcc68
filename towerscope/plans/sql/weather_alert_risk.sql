-- Alert rate of located readings by operator and weather, against the operator's rate in mild weather.
WITH located AS MATERIALIZED (
    SELECT row_number() OVER () AS _id, * FROM valid WHERE lat <> 0 AND lon <> 0
),
answers AS (
    SELECT l._id, arg_max(r, (r.requested_at, r.request_id)) AS r
    FROM located l JOIN parsed_replies r ON r.lat = l.lat AND r.lon = l.lon AND r.requested_at <= l.event_time GROUP BY l._id
),
judged AS (
    SELECT l.operator, l.alerted,
           CASE WHEN r IS NULL OR r.status <> 200 OR coalesce(r.temperature, r.wind_speed, r.rain, r.cloud_cover) IS NULL THEN 'UNKNOWN'
                WHEN coalesce(r.rain, 0) > 5 OR coalesce(r.wind_speed, 0) > 40 THEN 'HIGH'
                WHEN coalesce(r.rain, 0) > 1 OR coalesce(r.wind_speed, 0) > 20 OR coalesce(r.cloud_cover, 0) > 80 THEN 'MEDIUM'
                ELSE 'LOW' END AS weather_impact
    FROM located l LEFT JOIN answers USING (_id)
),
rates AS (
    SELECT operator, weather_impact, count(*) AS readings, count(*) FILTER (WHERE alerted) AS alert_readings,
           alert_readings / readings AS alert_rate
    FROM judged GROUP BY operator, weather_impact
)
SELECT r.*, r.alert_rate / nullif(m.alert_rate, 0) AS rate_ratio
FROM rates r LEFT JOIN rates m ON m.operator IS NOT DISTINCT FROM r.operator AND m.weather_impact = 'LOW'
