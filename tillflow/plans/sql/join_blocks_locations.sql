SELECT network, geoname_id, continent_name, country_name, city_name
FROM geo_blocks JOIN geo_locations USING (geoname_id)
