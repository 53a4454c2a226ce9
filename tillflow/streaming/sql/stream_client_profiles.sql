SELECT client_ip, count(*) AS purchases, sum(price) AS money_spent,
       min(event_time) AS first_time, max(event_time) AS last_time,
       first(product_category ORDER BY event_time DESC, product_category NULLS LAST)
           FILTER (event_time IS NOT NULL) AS last_category
FROM sales
WHERE client_ip <> ''
GROUP BY ALL
