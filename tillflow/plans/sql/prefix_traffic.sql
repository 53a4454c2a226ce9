SELECT network_size, prefix AS network, count(*) AS purchases, count(DISTINCT sales.address) AS addresses,
       sum(price) AS money_spent
FROM sales JOIN prefixes ON dotted = client_ip
WHERE network_size > 0
GROUP BY ALL
