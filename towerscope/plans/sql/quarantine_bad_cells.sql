SELECT * FROM (
    SELECT *, CASE WHEN NOT coalesce(net IN (1, 2, 3, 4), false) THEN 'unknown_operator'
                   WHEN lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 THEN 'missing_coordinates'
                   WHEN NOT coalesce("range" > 0, false) THEN 'no_range' END AS reason
    FROM cell_export
) WHERE reason IS NOT NULL
