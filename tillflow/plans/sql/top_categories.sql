SELECT product_category, count(*) AS products_sold
FROM purchases
GROUP BY ALL
ORDER BY products_sold DESC, product_category NULLS FIRST
LIMIT 10
