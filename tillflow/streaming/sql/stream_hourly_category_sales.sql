SELECT date_trunc('hour', event_time) AS window_start, product_category,
       count(*) AS products_sold, sum(price) AS money_spent
FROM sales
WHERE event_time IS NOT NULL
GROUP BY ALL
