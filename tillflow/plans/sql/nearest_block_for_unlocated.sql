WITH unlocated AS (
    SELECT address AS ip_number, count(*) AS purchases
    FROM sales ANTI JOIN (SELECT dotted FROM containment JOIN named_blocks USING (network)) ON dotted = client_ip
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT ip_number, purchases, distance, country_name
FROM unlocated
LEFT JOIN LATERAL (
    SELECT greatest(first_address - ip_number, ip_number - last_address) AS distance, country_name
    FROM used_blocks
    ORDER BY ALL
    LIMIT 1
) ON true
