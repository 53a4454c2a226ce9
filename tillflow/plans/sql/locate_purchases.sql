WITH winners AS (
    SELECT dotted, network_size, geoname_id, country_name, city_name
    FROM containment JOIN named_blocks USING (network)
    QUALIFY row_number() OVER (PARTITION BY dotted ORDER BY network_size DESC, geoname_id) = 1
)
SELECT * EXCLUDE (dotted) FROM purchases LEFT JOIN winners ON dotted = client_ip
