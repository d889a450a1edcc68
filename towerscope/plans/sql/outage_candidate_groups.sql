SELECT area, operator, window_start, window_end, affected_towers, readings, avg_signal, avg_drop_rate,
       affected_towers >= 3 AS is_outage
FROM outage_groups
