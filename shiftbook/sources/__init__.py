"""Data sources and sinks: delimited files, Parquet tables, databases and scratch storage."""
