"""Data sources and sinks: Parquet tables, message topics and the shared working directory."""
