WITH releases AS (
    SELECT true AS is_old, network, geoname_id FROM geo_blocks
    UNION ALL
    SELECT false, fields[1], integers[2] FROM line_fields WHERE delivery = 'blocks'
)
SELECT country_name,
       count(*) FILTER (is_old) AS old_purchases,
       count(*) FILTER (NOT is_old) AS new_purchases,
       coalesce(sum(price) FILTER (is_old), 0) AS old_money,
       coalesce(sum(price) FILTER (NOT is_old), 0) AS new_money
FROM sales
JOIN containment ON dotted = client_ip
JOIN releases USING (network)
JOIN geo_locations USING (geoname_id)
WHERE country_name <> ''
GROUP BY ALL
