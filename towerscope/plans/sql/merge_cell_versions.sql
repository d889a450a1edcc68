SELECT radio, mcc, net, area, cell, unit, lon, lat, "range", samples, changeable, created, updated, averageSignal
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY radio, mcc, net, area, cell
        ORDER BY updated DESC NULLS LAST, samples DESC NULLS LAST, "range" DESC NULLS LAST, lat DESC NULLS LAST,
                 lon DESC NULLS LAST, unit DESC NULLS LAST, created DESC NULLS LAST, changeable DESC NULLS LAST,
                 averageSignal DESC NULLS LAST) AS rn
    FROM cell_export
) WHERE rn = 1
