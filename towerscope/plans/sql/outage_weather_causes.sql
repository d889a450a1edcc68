WITH places AS (
    SELECT DISTINCT o.area, o.operator, o.window_start, o.window_end, v.lat, v.lon
    FROM outages o JOIN valid v ON v.degraded AND v.event_time >= o.window_start AND v.event_time < o.window_end
        AND v.area IS NOT DISTINCT FROM o.area AND v.operator IS NOT DISTINCT FROM o.operator
    WHERE v.lat <> 0 AND v.lon <> 0
),
answered AS (
    SELECT p.*, arg_max(r, (r.requested_at, r.request_id)) AS r
    FROM places p LEFT JOIN parsed_replies r ON r.lat = p.lat AND r.lon = p.lon AND r.requested_at <= p.window_end
    GROUP BY ALL
),
readings AS (
    SELECT * EXCLUDE (r), CASE WHEN r.status = 200 THEN r.temperature END AS temperature,
           CASE WHEN r.status = 200 THEN r.wind_speed END AS wind, CASE WHEN r.status = 200 THEN r.rain END AS rain,
           CASE WHEN r.status = 200 THEN r.cloud_cover END AS cloud
    FROM answered
),
judged AS (
    SELECT *, CASE WHEN coalesce(rain, 0) > 5 OR coalesce(wind, 0) > 40 THEN 3
                   WHEN coalesce(rain, 0) > 1 OR coalesce(wind, 0) > 20 OR coalesce(cloud, 0) > 80 THEN 2
                   ELSE 1 END AS severity
    FROM readings
),
counted AS (
    SELECT area, operator, window_start, count(*) AS locations, count(*) FILTER (WHERE severity = 3) AS high,
           count(*) FILTER (WHERE severity = 2) AS medium, count(*) FILTER (WHERE severity = 1) AS low,
           count(*) FILTER (WHERE coalesce(temperature, wind, rain, cloud) IS NULL) AS no_weather
    FROM judged GROUP BY ALL
)
SELECT o.area, o.operator, o.window_start, o.window_end, o.affected_towers, coalesce(locations, 0) AS locations,
       coalesce(high, 0) AS high, coalesce(medium, 0) AS medium, coalesce(no_weather, 0) AS no_weather,
       CASE WHEN high >= medium AND high >= low THEN 'HIGH' WHEN medium >= low THEN 'MEDIUM'
            WHEN low > 0 THEN 'LOW' END AS weather_impact,
       CASE WHEN high >= medium AND high >= low THEN 'Weather is the main cause of the issue'
            WHEN medium >= low THEN 'Weather may be a partial cause'
            WHEN low > 0 THEN 'Technical issue — not weather related' END AS conclusion
FROM outages o LEFT JOIN counted c ON c.area IS NOT DISTINCT FROM o.area AND c.operator IS NOT DISTINCT FROM o.operator
    AND c.window_start = o.window_start
