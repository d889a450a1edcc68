SELECT operator, count(*) AS alerts, count(*) FILTER (WHERE weather_impact IN ('MEDIUM', 'HIGH')) AS weather_related,
       count(*) FILTER (WHERE temperature IS NULL AND wind_speed IS NULL AND rain IS NULL AND cloud_cover IS NULL) AS no_weather,
       round(weather_related * 100.0 / count(*), 2)::DOUBLE AS weather_pct
FROM enriched_flat GROUP BY operator
