WITH listed AS (
    SELECT network_size, address AS prefix, count(*) AS block_rows
    FROM geo_blocks JOIN networks USING (network)
    GROUP BY ALL
),
traffic AS (
    SELECT network_size, count(DISTINCT prefix) AS client_networks, count(block_rows) AS matched_purchases
    FROM purchases JOIN prefixes ON dotted = client_ip LEFT JOIN listed USING (network_size, prefix)
    GROUP BY ALL
)
SELECT network_size, blocks, coalesce(client_networks, 0) AS client_networks,
       coalesce(matched_purchases, 0) AS matched_purchases
FROM (SELECT network_size, sum(block_rows)::BIGINT AS blocks FROM listed GROUP BY ALL)
LEFT JOIN traffic USING (network_size)
