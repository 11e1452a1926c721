"""Readers: CSV, JSON, Parquet, JDBC, topics and fetched feeds."""
