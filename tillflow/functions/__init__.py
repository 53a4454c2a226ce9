"""Column expressions for IP addresses, timestamps, prices, product names and CSV records."""
