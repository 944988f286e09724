"""Shared storage: files, scratch space, Parquet tables and the store that groups them."""
