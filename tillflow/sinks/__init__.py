"""Writers for delimited files, database tables and tables that support upserts."""
