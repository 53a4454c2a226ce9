SELECT DISTINCT network_size FROM geo_blocks JOIN networks USING (network)
