WITH releases AS (
    SELECT 1 AS edition, geoname_id, nullif(country_name, '') AS country_name, nullif(city_name, '') AS city_name
    FROM geo_locations
    UNION ALL
    SELECT 2, integers[1], fields[6], fields[9]
    FROM line_fields
    WHERE delivery = 'locations' AND integers[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY integers[1] ORDER BY line_id DESC) = 1
)
SELECT geoname_id, min(edition) AS from_release, nullif(max(edition), 2) AS to_release, country_name, city_name
FROM releases
GROUP BY ALL
