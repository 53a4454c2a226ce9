SELECT client_ip, network, network_size, purchases, block_rows
FROM (SELECT client_ip, count(*) AS purchases FROM purchases GROUP BY ALL)
JOIN containment ON dotted = client_ip
JOIN (SELECT network, count(*) AS block_rows FROM geo_blocks GROUP BY ALL) USING (network)
