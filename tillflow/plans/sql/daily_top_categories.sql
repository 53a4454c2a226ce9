WITH ranked AS (
    SELECT purchase_date, product_category, count(*) AS products_sold,
           row_number() OVER (
               PARTITION BY purchase_date ORDER BY products_sold DESC, product_category NULLS FIRST
           )::INTEGER AS category_rank
    FROM sales
    WHERE purchase_date IS NOT NULL
    GROUP BY purchase_date, product_category
)
SELECT today.*, yesterday.category_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.purchase_date = today.purchase_date - 1
    AND yesterday.product_category IS NOT DISTINCT FROM today.product_category
WHERE today.category_rank <= 10
