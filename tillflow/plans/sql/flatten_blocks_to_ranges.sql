WITH points AS (
    SELECT 0::BIGINT AS point
    UNION SELECT first_address FROM used_blocks
    UNION SELECT last_address + 1 FROM used_blocks WHERE last_address < 4294967295
),
owners AS (
    SELECT point, first(country_name ORDER BY network_size DESC, country_name) AS country_name
    FROM points LEFT JOIN used_blocks ON point BETWEEN first_address AND last_address
    GROUP BY point
),
changes AS (
    SELECT * FROM owners
    QUALIFY point = 0 OR country_name IS DISTINCT FROM lag(country_name) OVER (ORDER BY point)
)
SELECT point AS first_address, lead(point, 1, 4294967296) OVER (ORDER BY point) - 1 AS last_address, country_name
FROM changes
