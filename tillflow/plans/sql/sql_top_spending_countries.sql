SELECT country_name, sum(price) AS money_spent
FROM sales JOIN used_blocks ON address BETWEEN first_address AND last_address
GROUP BY ALL
ORDER BY money_spent DESC NULLS LAST, country_name
LIMIT 10
