SELECT ['category_day', 'category', 'day', 'total'][grouping(product_category, purchase_date) + 1] AS level,
       product_category, purchase_date,
       count(*) AS purchases,
       count(DISTINCT nullif(product_name, '')) AS products,
       count(DISTINCT nullif(client_ip, '')) AS clients,
       sum(price) AS money_spent
FROM sales
GROUP BY CUBE (product_category, purchase_date)
HAVING count(*) > 0
