SELECT lat, lon, count(*) AS cells, count(DISTINCT tower_id) AS towers,
       list_sort(list_distinct(list(radio) FILTER (WHERE radio IS NOT NULL))) AS radios,
       list_sort(list_distinct(list(operator) FILTER (WHERE operator IS NOT NULL))) AS operators,
       count(DISTINCT area) AS areas
FROM clean_towers GROUP BY lat, lon
