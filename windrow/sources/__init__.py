"""Data sources: Parquet tables, or a remote service accessed through a user-supplied client."""
