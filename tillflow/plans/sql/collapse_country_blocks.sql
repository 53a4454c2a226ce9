-- Of all prefixes around a country's outermost blocks, the full ones that lie in no wider full one.
WITH outermost AS (
    SELECT DISTINCT narrow.*
    FROM used_blocks AS narrow
    ANTI JOIN used_blocks AS wide
        ON wide.country_name = narrow.country_name AND wide.span > narrow.span
        AND narrow.first_address BETWEEN wide.first_address AND wide.last_address
),
filled AS (
    SELECT country_name, bits, first_address >> (32 - bits) AS head, sum(span)::BIGINT AS addresses
    FROM (SELECT *, unnest(range(network_size + 1)) AS bits FROM outermost)
    GROUP BY country_name, bits, head
    HAVING sum(span) = 1::BIGINT << (32 - bits)
),
widest AS (
    SELECT half.*, half.head << (32 - half.bits) AS start
    FROM filled AS half
    ANTI JOIN filled AS whole
        ON whole.country_name = half.country_name AND whole.bits = half.bits - 1 AND whole.head = half.head // 2
)
SELECT country_name,
       format('{}.{}.{}.{}/{}', start >> 24, start >> 16 & 255, start >> 8 & 255, start & 255, bits) AS network,
       addresses
FROM widest
