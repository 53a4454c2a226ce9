SELECT fields[2] AS product_category, count(*) AS products_sold
FROM line_fields
WHERE delivery = 'purchases'
GROUP BY ALL
ORDER BY products_sold DESC, product_category NULLS FIRST
LIMIT 10
