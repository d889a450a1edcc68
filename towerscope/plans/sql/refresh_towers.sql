SELECT cell AS tower_id,
       CASE net WHEN 1 THEN 'Orange' WHEN 2 THEN 'Vodafone' WHEN 3 THEN 'e&' WHEN 4 THEN 'WE' END AS operator,
       radio, lat, lon, area
FROM cell_export
WHERE mcc = 602 AND NOT coalesce(net IN (10, 11), false) AND lat IS NOT NULL AND lon IS NOT NULL
