WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE AS after_pause
    FROM client_sales
    WINDOW history AS (PARTITION BY client_ip ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_ip ORDER BY event_time) AS pauses FROM paused
)
SELECT client_ip, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS purchases, sum(price) AS money_spent
FROM numbered
GROUP BY client_ip, pauses
