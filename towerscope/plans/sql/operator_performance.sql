WITH agg AS (
    SELECT operator, count(*) AS total_towers,
           count(*) FILTER (WHERE radio = 'LTE') AS lte_towers,
           count(*) FILTER (WHERE radio = 'UMTS') AS umts_towers,
           count(*) FILTER (WHERE radio = 'GSM') AS gsm_towers,
           count(DISTINCT area) AS areas_covered
    FROM clean_towers GROUP BY operator
), pct AS (
    SELECT *, round(lte_towers * 100.0 / total_towers, 2)::DOUBLE AS lte_pct,
           round(umts_towers * 100.0 / total_towers, 2)::DOUBLE AS umts_pct,
           round(gsm_towers * 100.0 / total_towers, 2)::DOUBLE AS gsm_pct
    FROM agg
)
SELECT operator, total_towers, lte_towers, umts_towers, gsm_towers, lte_pct, umts_pct, gsm_pct, areas_covered,
       rank() OVER (ORDER BY lte_pct DESC) AS performance_rank
FROM pct
