SELECT country_name, product_price AS money_spent FROM located_sales
