SELECT network_size, address AS network, country_name FROM named_blocks JOIN networks USING (network)
