-- Base relations shared by the reference queries (DuckDB dialect, UTC).
src AS (
    SELECT "partition", "offset", published_at AT TIME ZONE 'UTC' AS published_at,
           regexp_replace(payload, ':(\s*)-?NaN(\s*[,}])', ':\1null\2', 'g') AS clean
    FROM tower_messages
),
checked AS (
    SELECT *, NOT coalesce(json_valid(clean)
                 AND json_type(CASE WHEN json_valid(clean) THEN clean ELSE '{}' END::JSON) = 'OBJECT', false) AS corrupt
    FROM src
),
fields AS (
    SELECT "partition", "offset", published_at, corrupt, j,
           json_extract_string(j, '$.tower_id') AS s_tower_id,
           json_extract_string(j, '$.operator') AS s_operator,
           json_extract_string(j, '$.radio') AS s_radio,
           json_extract_string(j, '$.lat') AS s_lat,
           json_extract_string(j, '$.lon') AS s_lon,
           json_extract_string(j, '$.area') AS s_area,
           json_extract_string(j, '$.ts') AS s_ts,
           json_extract_string(j, '$.timestamp') AS s_timestamp,
           json_extract_string(j, '$.signal_strength') AS s_signal,
           json_extract_string(j, '$.latency_ms') AS s_latency,
           json_extract_string(j, '$.connected_users') AS s_users,
           json_extract_string(j, '$.call_drop_rate') AS s_drop,
           json_extract_string(j, '$.is_peak_hour') AS s_peak,
           json_extract_string(j, '$.is_anomaly') AS s_anomaly
    FROM (SELECT *, CASE WHEN corrupt THEN '{}' ELSE clean END AS j FROM checked)
),
typed AS (
    SELECT "partition", "offset", published_at, corrupt,
           TRY_CAST(s_tower_id AS BIGINT) AS tower_id,
           s_operator AS operator,
           s_radio AS radio,
           CASE WHEN NOT isnan(TRY_CAST(s_lat AS DOUBLE)) THEN TRY_CAST(s_lat AS DOUBLE) END AS lat,
           CASE WHEN NOT isnan(TRY_CAST(s_lon AS DOUBLE)) THEN TRY_CAST(s_lon AS DOUBLE) END AS lon,
           TRY_CAST(s_area AS BIGINT) AS area,
           CASE WHEN s_ts IS NOT NULL AND s_ts <> '' THEN s_ts ELSE s_timestamp END AS ts,
           CASE WHEN NOT isnan(TRY_CAST(s_signal AS DOUBLE)) THEN TRY_CAST(s_signal AS DOUBLE) END AS signal_strength,
           CASE WHEN NOT isnan(TRY_CAST(s_latency AS DOUBLE)) THEN TRY_CAST(s_latency AS DOUBLE) END AS latency_ms,
           TRY_CAST(s_users AS INTEGER) AS connected_users,
           CASE WHEN NOT isnan(TRY_CAST(s_drop AS DOUBLE)) THEN TRY_CAST(s_drop AS DOUBLE) END AS call_drop_rate,
           TRY_CAST(s_peak AS BOOLEAN) AS is_peak_hour,
           TRY_CAST(s_anomaly AS BOOLEAN) AS is_anomaly
    FROM fields
),
decoded AS (
    SELECT "partition", "offset", published_at, tower_id, operator, radio, lat, lon, area, ts,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN TRY_CAST(substr(ts, 1, 10) || 'T' || substr(ts, 12)
                              || CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN '' ELSE 'Z' END
                              AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
           signal_strength, latency_ms, connected_users, call_drop_rate, is_peak_hour, is_anomaly, corrupt
    FROM typed
),
routed AS (
    SELECT *,
           CASE WHEN signal_strength BETWEEN -120 AND 0 AND latency_ms > 0 AND connected_users >= 0 THEN 'valid'
                WHEN coalesce(signal_strength < -120, false) OR coalesce(signal_strength > 0, false)
                     OR coalesce(latency_ms <= 0, false) OR coalesce(connected_users < 0, false) THEN 'dead_letter'
                ELSE 'unclassified' END AS route
    FROM decoded
),
valid AS (
    SELECT *,
           coalesce(signal_strength < -90, false) OR coalesce(call_drop_rate > 0.05, false)
               OR coalesce(latency_ms > 200, false) AS alerted,
           coalesce(signal_strength < -90, false) OR coalesce(call_drop_rate > 0.05, false) AS degraded
    FROM routed WHERE route = 'valid'
),
alerts AS (
    SELECT "partition", "offset", tower_id, operator, lat, lon, area, ts, event_time, signal_strength,
           latency_ms, connected_users, call_drop_rate,
           CASE WHEN signal_strength < -90 AND connected_users > 800 THEN 'OVERLOADED'
                WHEN signal_strength < -90 THEN 'WEAK_SIGNAL'
                WHEN call_drop_rate > 0.05 THEN 'HIGH_DROP_RATE'
                WHEN latency_ms > 200 THEN 'HIGH_LATENCY'
                ELSE 'DEGRADED' END AS alert_type
    FROM valid WHERE alerted
),
outage_groups AS (
    SELECT area, operator,
           make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 600000000) * 600000000 + 600000000) AS window_end,
           count(DISTINCT tower_id) AS affected_towers,
           count(*) AS readings,
           CAST(sum(CAST(signal_strength AS DECIMAL(38, 6))) AS DOUBLE) / count(signal_strength) AS avg_signal,
           CAST(sum(CAST(call_drop_rate AS DECIMAL(38, 8))) AS DOUBLE) / count(call_drop_rate) AS avg_drop_rate
    FROM valid WHERE event_time IS NOT NULL AND degraded
    GROUP BY ALL
),
outages AS (
    SELECT area, operator, window_start, window_end, affected_towers, avg_signal, avg_drop_rate,
           'REGIONAL_OUTAGE' AS alert_type
    FROM outage_groups WHERE affected_towers >= 3
),
clean_towers AS (
    SELECT cell AS tower_id, radio,
           CASE net WHEN 1 THEN 'Orange' WHEN 2 THEN 'Vodafone' WHEN 3 THEN 'e&' WHEN 4 THEN 'WE' END AS operator,
           net, lat, lon, "range", area
    FROM cell_export
    WHERE net IN (1, 2, 3, 4) AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND "range" > 0
),
replies AS (
    SELECT request_id, lat, lon, requested_at AT TIME ZONE 'UTC' AS requested_at, status,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END::JSON) = 'OBJECT'
                THEN body ELSE '{}' END AS b
    FROM weather_replies
),
parsed_replies AS (
    SELECT request_id, lat, lon, requested_at, status,
           TRY_CAST(json_extract_string(b, '$.current.temperature_2m') AS DOUBLE) AS temperature,
           TRY_CAST(json_extract_string(b, '$.current.wind_speed_10m') AS DOUBLE) AS wind_speed,
           TRY_CAST(json_extract_string(b, '$.current.rain') AS DOUBLE) AS rain,
           TRY_CAST(json_extract_string(b, '$.current.cloud_cover') AS INTEGER) AS cloud_cover,
           coalesce(json_type(b, '$.current') = 'OBJECT', false) AS has_current
    FROM replies
),
located_alerts AS (
    SELECT * FROM alerts WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
),
numbered_alerts AS MATERIALIZED (
    SELECT row_number() OVER () AS _row, * FROM located_alerts
),
alert_weather AS (
    SELECT _row,
           CASE WHEN status = 200 THEN temperature END AS temperature,
           CASE WHEN status = 200 THEN wind_speed END AS wind_speed,
           CASE WHEN status = 200 THEN rain END AS rain,
           CASE WHEN status = 200 THEN cloud_cover END AS cloud_cover
    FROM (
        SELECT n._row, r.status, r.temperature, r.wind_speed, r.rain, r.cloud_cover,
               row_number() OVER (PARTITION BY n._row ORDER BY r.requested_at DESC, r.request_id DESC) AS rn
        FROM numbered_alerts n
        JOIN parsed_replies r ON r.lat = n.lat AND r.lon = n.lon AND r.requested_at <= n.event_time
    ) WHERE rn = 1
),
enriched_flat AS (
    SELECT a.*, w.temperature, w.wind_speed, w.rain, w.cloud_cover,
           CASE WHEN coalesce(w.rain, 0) > 5 OR coalesce(w.wind_speed, 0) > 40 THEN 'HIGH'
                WHEN coalesce(w.rain, 0) > 1 OR coalesce(w.wind_speed, 0) > 20 OR coalesce(w.cloud_cover, 0) > 80 THEN 'MEDIUM'
                ELSE 'LOW' END AS weather_impact
    FROM numbered_alerts a LEFT JOIN alert_weather w USING (_row)
),
archive_timed AS (
    SELECT *,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN TRY_CAST(substr(ts, 1, 10) || 'T' || substr(ts, 12)
                              || CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN '' ELSE 'Z' END
                              AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
    FROM event_archive
)
