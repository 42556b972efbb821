"""Readers and writers for text folders, Parquet line tables, scratch space and stored tables."""
