SELECT radio, count(*) AS readings, count(*) FILTER (WHERE alerted) AS alert_readings,
       (count(*) FILTER (WHERE alerted))::DOUBLE / count(*) AS alert_rate
FROM valid GROUP BY radio
