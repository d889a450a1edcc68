SELECT lat, lon, request_id, requested_at, temperature, wind_speed, rain, cloud_cover
FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM parsed_replies WHERE status = 200 AND has_current
) WHERE rn = 1
