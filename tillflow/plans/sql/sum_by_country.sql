SELECT country_name, count(*) AS purchases, sum(price) AS money_spent FROM located_sales GROUP BY ALL
