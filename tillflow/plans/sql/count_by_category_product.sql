SELECT product_category, product_name, count(*) AS products_sold FROM purchases GROUP BY ALL
