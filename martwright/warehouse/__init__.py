"""Storage layout, catalog registration and replacement of external Parquet tables."""
