SELECT CASE grouping(continent_name, country_name, city_name)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'total' END AS level,
       continent_name, country_name, city_name, count(*) AS purchases, sum(price) AS money_spent
FROM located_sales
GROUP BY ROLLUP (continent_name, country_name, city_name)
HAVING count(*) > 0
