SELECT network,
       ((address + 2147483648) % 4294967296 - 2147483648)::INTEGER AS ip,
       network_size,
       ((address // span * span + 2147483648) % 4294967296 - 2147483648)::INTEGER AS masked_ip
FROM networks SEMI JOIN geo_blocks USING (network)
