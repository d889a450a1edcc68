WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY radio, mcc, net, area, cell
        ORDER BY updated DESC NULLS LAST, samples DESC NULLS LAST, "range" DESC NULLS LAST, lat DESC NULLS LAST,
                 lon DESC NULLS LAST, unit DESC NULLS LAST, created DESC NULLS LAST, changeable DESC NULLS LAST,
                 averageSignal DESC NULLS LAST) AS rn
    FROM cell_export
), newest AS (
    SELECT * FROM ranked WHERE rn = 1
), previous AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (
            PARTITION BY c.radio, c.mcc, c.net, c.area, c.cell
            ORDER BY c.updated DESC NULLS LAST, c.samples DESC NULLS LAST, c."range" DESC NULLS LAST,
                     c.lat DESC NULLS LAST, c.lon DESC NULLS LAST, c.unit DESC NULLS LAST,
                     c.created DESC NULLS LAST, c.changeable DESC NULLS LAST, c.averageSignal DESC NULLS LAST) AS rp
        FROM cell_export c JOIN newest n
          ON c.radio IS NOT DISTINCT FROM n.radio AND c.mcc IS NOT DISTINCT FROM n.mcc
         AND c.net IS NOT DISTINCT FROM n.net AND c.area IS NOT DISTINCT FROM n.area AND c.cell IS NOT DISTINCT FROM n.cell
        WHERE c.updated < n.updated
    ) WHERE rp = 1
)
SELECT n.radio, n.mcc, n.net, n.area, n.cell, p.updated AS previous_updated, n.updated,
       p.lat AS previous_lat, p.lon AS previous_lon, n.lat, n.lon,
       2 * 6371000.0 * asin(sqrt(pow(sin((radians(n.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(n.lat)) * pow(sin((radians(n.lon) - radians(p.lon)) / 2), 2))) AS moved_m,
       p."range" AS previous_range, n."range", n."range" - p."range" AS range_change
FROM newest n JOIN previous p
  ON p.radio IS NOT DISTINCT FROM n.radio AND p.mcc IS NOT DISTINCT FROM n.mcc AND p.net IS NOT DISTINCT FROM n.net
 AND p.area IS NOT DISTINCT FROM n.area AND p.cell IS NOT DISTINCT FROM n.cell
