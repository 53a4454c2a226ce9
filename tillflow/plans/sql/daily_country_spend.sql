SELECT *,
       sum(money_spent) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS money_7_days,
       sum(money_spent) OVER by_day AS money_to_date
FROM (
    SELECT country_name, purchase_date, count(*) AS purchases, coalesce(sum(price), 0) AS money_spent
    FROM located_sales
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY country_name ORDER BY purchase_date)
