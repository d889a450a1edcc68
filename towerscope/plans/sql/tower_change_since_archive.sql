WITH both_sides AS (
    SELECT tower_id, is_peak_hour, false AS live, signal_strength AS s, latency_ms AS l, call_drop_rate AS d
    FROM event_archive
    UNION ALL
    SELECT tower_id, is_peak_hour, true, signal_strength, latency_ms, call_drop_rate FROM valid WHERE tower_id IS NOT NULL
),
clean AS (
    SELECT tower_id, is_peak_hour, live, CASE WHEN NOT isnan(s) THEN s END AS s, CASE WHEN NOT isnan(l) THEN l END AS l,
           CASE WHEN NOT isnan(d) THEN d END AS d
    FROM both_sides
),
figures AS (
    SELECT tower_id, is_peak_hour, count(*) FILTER (WHERE NOT live) AS history_readings,
           count(*) FILTER (WHERE live) AS readings,
           avg(s) FILTER (WHERE NOT live) AS history_avg_signal, avg(s) FILTER (WHERE live) AS avg_signal,
           avg(l) FILTER (WHERE NOT live) AS history_avg_latency, avg(l) FILTER (WHERE live) AS avg_latency,
           avg(d) FILTER (WHERE NOT live) AS history_avg_drop_rate, avg(d) FILTER (WHERE live) AS avg_drop_rate,
           sqrt(var_samp(s) FILTER (WHERE live) / count(s) FILTER (WHERE live)
                + var_samp(s) FILTER (WHERE NOT live) / count(s) FILTER (WHERE NOT live)) AS error
    FROM clean GROUP BY tower_id, is_peak_hour
)
SELECT * EXCLUDE (error), (avg_signal - history_avg_signal) / nullif(error, 0) AS signal_t
FROM figures
