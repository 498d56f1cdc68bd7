"""Data sources and sinks: archives, topics, Parquet tables and databases."""
