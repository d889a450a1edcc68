SELECT date_trunc('hour', requested_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 200 AND temperature IS NOT NULL AND wind_speed IS NOT NULL AND rain IS NOT NULL AND cloud_cover IS NOT NULL) AS complete,
       count(*) FILTER (WHERE status = 200 AND (temperature IS NULL OR wind_speed IS NULL OR rain IS NULL OR cloud_cover IS NULL)) AS partial,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed
FROM parsed_replies GROUP BY ALL
