"""Writers for Parquet directories, catalog tables and versioned tables that support upserts."""
