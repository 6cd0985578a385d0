"""Storage layer: CSV and Parquet tables, organized into the zones of a store."""
