SELECT CAST(event_time AS DATE) AS event_date, operator, count(*) AS rows, count(DISTINCT tower_id) AS towers,
       avg(signal_strength) AS avg_signal, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(firmware) AS with_firmware
FROM archive_timed GROUP BY ALL
