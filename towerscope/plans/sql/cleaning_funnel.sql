SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE net IN (1, 2, 3, 4)) AS after_operator,
       count(*) FILTER (WHERE net IN (1, 2, 3, 4) AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0) AS after_coordinates,
       (SELECT count(*) FROM clean_towers) AS after_range
FROM cell_export
