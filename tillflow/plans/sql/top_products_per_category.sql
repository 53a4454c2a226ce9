SELECT product_category, product_name, count(*) AS products_sold
FROM purchases
GROUP BY product_category, product_name
QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY products_sold DESC, product_name NULLS FIRST) <= 10
