WITH daily AS (
    SELECT purchase_date, product_name, count(*) AS products_sold
    FROM sales
    WHERE purchase_date IS NOT NULL AND product_name <> ''
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(sum(earlier.products_sold), 0)::BIGINT AS sold_before
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.product_name = today.product_name AND today.purchase_date - earlier.purchase_date IN (1, 2, 3)
    GROUP BY ALL
)
SELECT purchase_date,
       row_number() OVER (
           PARTITION BY purchase_date ORDER BY growth DESC, products_sold DESC, product_name
       )::INTEGER AS trend_rank,
       product_name, products_sold, sold_before, growth
FROM (SELECT *, (3 * products_sold + 3) / (sold_before + 3) AS growth FROM compared)
WHERE growth > 1
QUALIFY trend_rank <= 10
