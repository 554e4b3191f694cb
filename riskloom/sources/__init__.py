"""I/O for Parquet tables, CSV files and keyed tables with upsert support."""
