SELECT tower_id, operator, radio, lat, lon, area,
       CASE radio WHEN 'LTE' THEN 4 WHEN 'UMTS' THEN 3 WHEN 'GSM' THEN 2 ELSE 1 END AS radio_score,
       CASE operator WHEN 'Vodafone' THEN 1 WHEN 'e&' THEN 2 WHEN 'Orange' THEN 3 WHEN 'WE' THEN 4 END AS operator_rank,
       25.0 * CASE radio WHEN 'LTE' THEN 4 WHEN 'UMTS' THEN 3 WHEN 'GSM' THEN 2 ELSE 1 END AS health_score
FROM clean_towers
