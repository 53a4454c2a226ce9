SELECT product_category, product_name, count(*) AS purchases,
       min(place) AS first_position, max(place) AS last_position
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY product_name NULLS FIRST) AS place
    FROM purchases
)
GROUP BY ALL
