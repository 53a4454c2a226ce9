SELECT product_name, product_category, product_price, tstmp,
       format('{}.{}.{}.0', address >> 24, address >> 16 & 255, address >> 8 & 255) AS client_network
FROM sales
