WITH changes AS (
    SELECT *, product_category IS DISTINCT FROM lag(product_category, 1, product_category) OVER history AS changed
    FROM client_sales
    WINDOW history AS (PARTITION BY client_ip ORDER BY event_time, product_category NULLS FIRST)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (changed) OVER so_far AS run_number
    FROM changes
    WINDOW so_far AS (PARTITION BY client_ip ORDER BY event_time, product_category NULLS FIRST)
)
SELECT client_ip, run_number, product_category, count(*) AS purchases,
       min(event_time) AS first_time, max(event_time) AS last_time, sum(price) AS money_spent
FROM numbered
GROUP BY ALL
