"""Table schemas, parquet loading and CSV exchange."""
