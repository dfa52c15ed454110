"""Reading and writing tables: CSV for exchange, Parquet for storage."""
