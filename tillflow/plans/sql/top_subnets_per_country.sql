SELECT country_name,
       row_number() OVER (PARTITION BY country_name ORDER BY money DESC, head)::INTEGER AS subnet_rank,
       format('{}.{}.{}.0/24', head >> 16, head >> 8 & 255, head & 255) AS subnet,
       purchases, addresses, money::DOUBLE AS money_spent
FROM (
    SELECT country_name, address // 256 AS head, count(*) AS purchases, count(DISTINCT address) AS addresses,
           sum(price::DECIMAL(38, 6)) AS money
    FROM located_sales
    WHERE price IS NOT NULL
    GROUP BY ALL
)
QUALIFY subnet_rank <= 10
