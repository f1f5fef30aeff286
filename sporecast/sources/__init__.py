"""Table sources: Parquet tables, uploaded CSV lines and stored model tables."""
