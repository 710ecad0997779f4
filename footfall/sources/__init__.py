"""Data sources: Parquet tables, export files, topics and replays."""
