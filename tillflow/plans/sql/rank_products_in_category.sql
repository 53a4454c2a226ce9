SELECT product_category, product_name, count(*) AS products_sold,
       row_number() OVER (
           PARTITION BY product_category ORDER BY products_sold DESC, product_name NULLS FIRST
       ) AS product_rank
FROM purchases
GROUP BY product_category, product_name
