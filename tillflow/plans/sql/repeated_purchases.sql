SELECT *, count(*) AS copies FROM purchases GROUP BY ALL HAVING copies > 1
