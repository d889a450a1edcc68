WITH risk AS (
    SELECT area, round(100 - round(count(*) FILTER (WHERE radio = 'LTE') * 100.0 / count(*), 2), 2)::DOUBLE AS risk_score,
           round(count(*) FILTER (WHERE radio = 'LTE') * 100.0 / count(*), 2)::DOUBLE AS pct
    FROM clean_towers GROUP BY area
)
SELECT r.area, CASE WHEN pct >= 70 THEN 'LOW' WHEN pct >= 40 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level, r.risk_score,
       (SELECT count(*) FROM outages o WHERE o.area = r.area) AS outage_windows,
       (SELECT max(affected_towers) FROM outages o WHERE o.area = r.area) AS max_affected_towers,
       (SELECT count(*) FROM alerts a WHERE a.area = r.area) AS alert_readings
FROM risk r
