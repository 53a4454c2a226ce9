SELECT floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude,
       count(*) AS purchases, count(DISTINCT address) AS addresses, sum(price) AS money_spent
FROM sales JOIN containment ON dotted = client_ip JOIN geo_blocks USING (network)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
