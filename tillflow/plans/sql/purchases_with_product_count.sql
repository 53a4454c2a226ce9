SELECT *, count(*) OVER (PARTITION BY product_category, product_name) AS purchase_count FROM purchases
