SELECT network,
       CASE WHEN network IS NOT NULL THEN network_size IS NOT NULL END AS is_valid,
       coalesce(networks.address, bare.address) AS address,
       network_size,
       networks.address // span * span AS first_address,
       first_address + span - 1 AS last_address,
       networks.address <> first_address AS has_host_bits,
       block_rows
FROM (SELECT network, count(*) AS block_rows FROM geo_blocks GROUP BY ALL)
LEFT JOIN networks USING (network)
LEFT JOIN addresses AS bare ON dotted = network
