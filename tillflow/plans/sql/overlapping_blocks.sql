WITH entries AS (
    SELECT *, count(*) AS block_rows,
           format('{}.{}.{}.{}/{}', first_address >> 24, first_address >> 16 & 255, first_address >> 8 & 255,
                  first_address & 255, network_size) AS network
    FROM used_blocks
    GROUP BY ALL
)
SELECT wide.network AS outer_network, wide.country_name AS outer_country,
       narrow.network AS inner_network, narrow.country_name AS inner_country,
       wide.block_rows AS outer_rows, narrow.block_rows AS inner_rows, narrow.span AS shared_addresses
FROM entries AS wide JOIN entries AS narrow ON narrow.first_address BETWEEN wide.first_address AND wide.last_address
WHERE (wide.network_size, wide.country_name) < (narrow.network_size, narrow.country_name)
