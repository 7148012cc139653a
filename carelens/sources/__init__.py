"""Readers and writers for feed files, Parquet datasets and the store."""
