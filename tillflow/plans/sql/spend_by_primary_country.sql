WITH winners AS (
    SELECT dotted, first(country_name ORDER BY network_size DESC, geoname_id) AS country_name
    FROM containment JOIN named_blocks USING (network)
    GROUP BY dotted
)
SELECT country_name, count(*) AS purchases, sum(price) AS money_spent
FROM sales LEFT JOIN winners ON dotted = client_ip
GROUP BY ALL
