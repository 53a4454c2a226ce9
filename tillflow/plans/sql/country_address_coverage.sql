WITH pieces AS (
    SELECT point, lead(point) OVER (ORDER BY point) - point AS size
    FROM (SELECT first_address AS point FROM used_blocks UNION SELECT last_address + 1 FROM used_blocks)
),
claims AS (
    SELECT country_name, size, count(*) OVER (PARTITION BY point) AS claimants
    FROM pieces JOIN used_blocks ON point BETWEEN first_address AND last_address
    GROUP BY country_name, point, size
)
SELECT *
FROM (SELECT country_name, count(*) AS blocks, sum(span)::BIGINT AS listed_addresses FROM used_blocks GROUP BY ALL)
JOIN (
    SELECT country_name, sum(size)::BIGINT AS covered_addresses,
           sum(IF(claimants > 1, size, 0))::BIGINT AS contested_addresses
    FROM claims
    GROUP BY ALL
) USING (country_name)
