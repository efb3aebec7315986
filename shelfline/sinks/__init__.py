"""Sinks for Parquet layouts and SQL warehouses. None of them deletes files."""
