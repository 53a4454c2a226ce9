WITH ranked AS (
    SELECT product_name, sum(product_price::DECIMAL(38, 6)) AS own,
           row_number() OVER best_first AS revenue_rank,
           sum(own) OVER best_first AS cumulative,
           sum(own) OVER () AS total
    FROM purchases
    WHERE product_name <> '' AND isfinite(product_price) AND product_price >= 0.01
    GROUP BY product_name
    WINDOW best_first AS (ORDER BY own DESC, product_name)
)
SELECT product_name, own::DOUBLE AS revenue, revenue_rank, cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN cumulative - own < total * 0.8 THEN 'A'
            WHEN cumulative - own < total * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
