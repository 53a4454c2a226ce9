SELECT client_ip, product_name, event_time,
       lag(event_time) OVER (PARTITION BY client_ip, product_name ORDER BY event_time) AS previous_time,
       count(*) AS purchases
FROM client_sales
WHERE product_name <> ''
GROUP BY client_ip, product_name, event_time
QUALIFY previous_time >= event_time - INTERVAL 10 MINUTE
