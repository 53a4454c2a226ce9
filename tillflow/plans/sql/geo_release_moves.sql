WITH releases AS (
    SELECT true AS is_old, network, geoname_id FROM geo_blocks
    UNION ALL
    SELECT false, fields[1], integers[2] FROM line_fields WHERE delivery = 'blocks'
),
winners AS (
    SELECT dotted,
           first(country_name ORDER BY network_size DESC, geoname_id) FILTER (is_old) AS old_country,
           first(country_name ORDER BY network_size DESC, geoname_id) FILTER (NOT is_old) AS new_country
    FROM containment JOIN releases USING (network) JOIN geo_locations USING (geoname_id)
    WHERE country_name <> ''
    GROUP BY dotted
)
SELECT old_country, new_country, count(DISTINCT client_ip) AS clients, count(*) AS purchases, sum(price) AS money_spent
FROM sales JOIN winners ON dotted = client_ip
WHERE old_country IS DISTINCT FROM new_country
GROUP BY ALL
