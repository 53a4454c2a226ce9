SELECT product_category,
       row_number() OVER (
           PARTITION BY product_category ORDER BY count(*) DESC, product_name NULLS FIRST
       )::INTEGER AS product_rank,
       product_name, count(*) AS products_sold
FROM purchases
GROUP BY product_category, product_name
QUALIFY product_rank <= 10
