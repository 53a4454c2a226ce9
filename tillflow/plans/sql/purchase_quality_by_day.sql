SELECT purchase_date,
       count(*) AS purchases,
       count(*) FILTER (coalesce(product_name, '') = '') AS missing_name,
       count(*) FILTER (coalesce(product_category, '') = '') AS missing_category,
       count(*) FILTER (price IS NULL) AS missing_price,
       count(*) FILTER (price <= 0) AS nonpositive_price,
       count(*) FILTER (coalesce(client_ip, '') = '') AS missing_address,
       count(*) FILTER (client_ip <> '' AND address IS NULL) AS malformed_address
FROM sales
GROUP BY ALL
