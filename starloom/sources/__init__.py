"""Data sources: Parquet tables, the HTTP feed and landed JSON files."""
