SELECT operator, peak, count(*) AS readings, avg(signal_strength) AS avg_signal, avg(latency_ms) AS avg_latency,
       avg(connected_users)::DOUBLE AS avg_users,
       count(*) FILTER (WHERE is_peak_hour IS NOT NULL AND is_peak_hour <> peak) AS flag_mismatches
FROM (
    SELECT *, hour((event_time AT TIME ZONE 'UTC') AT TIME ZONE 'Africa/Cairo') IN (7, 8, 9, 17, 18, 19) AS peak
    FROM valid WHERE event_time IS NOT NULL
) GROUP BY operator, peak
