"""Readers: the typed Parquet tables, delivered feed members and ZIP archives."""
