WITH agg AS (
    SELECT area, count(*) AS total_towers,
           count(*) FILTER (WHERE radio = 'LTE') AS lte_count,
           count(*) FILTER (WHERE radio = 'UMTS') AS umts_count,
           count(*) FILTER (WHERE radio = 'GSM') AS gsm_count
    FROM clean_towers GROUP BY area
), pct AS (
    SELECT *, round(lte_count * 100.0 / total_towers, 2)::DOUBLE AS lte_coverage_pct FROM agg
)
SELECT area, total_towers, lte_count, umts_count, gsm_count, lte_coverage_pct,
       CASE WHEN lte_coverage_pct >= 70 THEN 'LOW' WHEN lte_coverage_pct >= 40 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       round(100 - lte_coverage_pct, 2)::DOUBLE AS risk_score
FROM pct
