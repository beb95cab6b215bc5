"""Input and output: CSV and Parquet files, updatable tables and the shared workspace."""
