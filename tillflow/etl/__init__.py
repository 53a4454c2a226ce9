"""Jobs that load, maintain, export and publish stored tables."""
