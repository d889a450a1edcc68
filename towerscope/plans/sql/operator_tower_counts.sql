SELECT operator, count(*) AS towers FROM clean_towers GROUP BY operator
