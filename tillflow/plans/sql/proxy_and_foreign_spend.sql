SELECT country_name,
       count(*) AS purchases,
       coalesce(sum(price), 0) AS money_spent,
       coalesce(sum(price) FILTER (is_anonymous_proxy), 0) AS proxy_money,
       coalesce(sum(price) FILTER (is_satellite_provider), 0) AS satellite_money,
       coalesce(sum(price) FILTER (registry NOT IN ('', country_name)), 0) AS foreign_money
FROM located_sales
LEFT JOIN (SELECT geoname_id AS registered_country_geoname_id, country_name AS registry FROM geo_locations)
    USING (registered_country_geoname_id)
GROUP BY ALL
