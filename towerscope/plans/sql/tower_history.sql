WITH versions AS (
    SELECT *, make_timestamp(updated * 1000000) AS valid_from
    FROM cell_export
    QUALIFY row_number() OVER (
        PARTITION BY radio, mcc, net, area, cell, updated
        ORDER BY samples DESC NULLS LAST, "range" DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
                 unit DESC NULLS LAST, created DESC NULLS LAST, changeable DESC NULLS LAST,
                 averageSignal DESC NULLS LAST) = 1
)
SELECT radio, mcc, net, area, cell, unit, lon, lat, "range", samples, changeable, created, updated, averageSignal,
       valid_from, lead(valid_from) OVER later AS valid_to, lead(valid_from) OVER later IS NULL AS is_current
FROM versions
WINDOW later AS (PARTITION BY radio, mcc, net, area, cell ORDER BY updated)
