WITH cited AS (
    SELECT 'geoname_id' AS id_column, geoname_id FROM geo_blocks
    UNION ALL SELECT 'registered_country_geoname_id', registered_country_geoname_id FROM geo_blocks
    UNION ALL SELECT 'represented_country_geoname_id', represented_country_geoname_id FROM geo_blocks
)
SELECT id_column, cited.geoname_id,
       CASE WHEN cited.geoname_id IS NULL THEN IF(id_column = 'geoname_id', 'missing', NULL)
            WHEN place.geoname_id IS NULL THEN 'unknown'
            WHEN coalesce(country_name, '') = '' THEN 'no_country' END AS problem,
       count(*) AS block_rows
FROM cited LEFT JOIN geo_locations AS place ON cited.geoname_id = place.geoname_id
WHERE problem IS NOT NULL
GROUP BY ALL
