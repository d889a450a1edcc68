SELECT operator, count(*) AS towers,
       avg(25.0 * CASE radio WHEN 'LTE' THEN 4 WHEN 'UMTS' THEN 3 WHEN 'GSM' THEN 2 ELSE 1 END)::DOUBLE AS mean_health_score
FROM clean_towers GROUP BY operator
