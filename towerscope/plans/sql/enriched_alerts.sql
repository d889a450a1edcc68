SELECT "partition", "offset", tower_id, operator, lat, lon, area, ts, event_time, signal_strength, latency_ms,
       connected_users, call_drop_rate, alert_type,
       struct_pack(temperature := temperature, wind_speed := wind_speed, rain := rain,
                   cloud_cover := cloud_cover, weather_impact := weather_impact) AS weather,
       CASE weather_impact WHEN 'LOW' THEN 'Technical issue — not weather related'
                           WHEN 'MEDIUM' THEN 'Weather may be a partial cause'
                           ELSE 'Weather is the main cause of the issue' END AS conclusion
FROM enriched_flat
