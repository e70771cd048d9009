"""Data sources: Parquet extracts, change feeds and the operational database."""
