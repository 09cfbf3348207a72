"""I/O for delivery files, Parquet tables, scratch storage and databases."""
