SELECT product_category, product_name, count(*) AS products_sold, sum(price) AS money_spent,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM sales
GROUP BY ALL
