SELECT country_name,
       row_number() OVER (
           PARTITION BY country_name ORDER BY count(*) DESC, product_name NULLS FIRST
       )::INTEGER AS product_rank,
       product_name, count(*) AS products_sold, sum(price) AS money_spent
FROM located_sales
GROUP BY country_name, product_name
QUALIFY product_rank <= 10
