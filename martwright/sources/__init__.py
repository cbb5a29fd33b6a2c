"""Data sources: CSV files, tables of raw CSV lines and Parquet datasets."""
