WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE AS after_pause
    FROM client_sales
    WINDOW history AS (PARTITION BY client_ip ORDER BY event_time)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY client_ip ORDER BY event_time) AS session_number
    FROM paused
)
SELECT client_ip, session_number, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS purchases, count(DISTINCT nullif(product_category, '')) AS categories, sum(price) AS money_spent
FROM numbered
GROUP BY ALL
