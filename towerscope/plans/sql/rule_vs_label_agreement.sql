SELECT operator,
       count(*) FILTER (WHERE alerted AND is_anomaly) AS true_pos,
       count(*) FILTER (WHERE alerted AND NOT is_anomaly) AS false_pos,
       count(*) FILTER (WHERE NOT alerted AND is_anomaly) AS false_neg,
       count(*) FILTER (WHERE NOT alerted AND NOT is_anomaly) AS true_neg,
       count(*) FILTER (WHERE is_anomaly IS NULL) AS unlabeled,
       CASE WHEN true_pos + false_pos > 0 THEN true_pos / (true_pos + false_pos) END AS "precision",
       CASE WHEN true_pos + false_neg > 0 THEN true_pos / (true_pos + false_neg) END AS recall
FROM valid GROUP BY operator
