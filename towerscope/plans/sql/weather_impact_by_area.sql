SELECT area, operator, CAST(event_time AS DATE) AS day, weather_impact, count(*) AS alerts,
       count(DISTINCT tower_id) AS towers
FROM enriched_flat GROUP BY ALL
