SELECT request_id, lat, lon, requested_at, status, temperature, wind_speed, rain, cloud_cover,
       coalesce(status = 200 AND temperature IS NOT NULL AND wind_speed IS NOT NULL AND rain IS NOT NULL
                AND cloud_cover IS NOT NULL, false) AS complete
FROM parsed_replies
