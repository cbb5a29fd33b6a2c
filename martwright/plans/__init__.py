"""End-to-end job that publishes CSV files as a validated external Parquet table."""
