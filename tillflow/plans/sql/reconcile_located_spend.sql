WITH matches AS (
    SELECT dotted, count(nullif(country_name, '')) AS hits, count(geoname_id) AS places
    FROM containment JOIN geo_blocks USING (network) LEFT JOIN geo_locations USING (geoname_id)
    GROUP BY ALL
)
SELECT CASE WHEN coalesce(client_ip, '') = '' THEN 'missing_address'
            WHEN address IS NULL THEN 'malformed_address'
            WHEN hits > 1 THEN 'several'
            WHEN hits = 1 THEN 'once'
            WHEN places > 0 THEN 'no_country'
            ELSE 'no_place' END AS status,
       count(*) AS purchases,
       coalesce(sum(price), 0) AS money_spent,
       coalesce(sum(price * hits), 0) AS money_reported
FROM sales LEFT JOIN matches ON dotted = client_ip
GROUP BY ALL
