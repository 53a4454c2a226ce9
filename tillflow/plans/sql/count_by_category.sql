SELECT product_category, count(*) AS products_sold FROM purchases GROUP BY ALL
