SELECT nullif(product_name, '') AS product_name, nullif(product_category, '') AS product_category, product_price,
       nullif(tstmp, '') AS tstmp, nullif(client_ip, '') AS client_ip
FROM purchases
