WITH landed AS (
    SELECT fields[1] AS product_name, fields[2] AS product_category, decimals[3] AS price, fields[5] AS dotted
    FROM line_fields WHERE delivery = 'purchases'
)
SELECT report, product_category, product_name, country_name, purchase_count, money_spent
FROM (
    (SELECT 'top_purchased_categories' AS report, product_category, count(product_name) AS purchase_count
     FROM landed GROUP BY ALL ORDER BY purchase_count DESC, product_category NULLS FIRST LIMIT 10)
    UNION ALL BY NAME
    (SELECT 'top_purchased_products_per_category' AS report, product_category, product_name, count(*) AS purchase_count
     FROM landed GROUP BY product_category, product_name
     QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, product_name NULLS FIRST) <= 10)
    UNION ALL BY NAME
    (SELECT 'top_spending_countries' AS report, country_name, sum(price) FILTER (isfinite(price)) AS money_spent
     FROM landed JOIN containment USING (dotted) JOIN named_blocks USING (network)
     GROUP BY ALL ORDER BY money_spent DESC NULLS LAST, country_name LIMIT 10)
)
