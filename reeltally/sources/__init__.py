"""Readers for stored tables, Parquet shards and raw text files."""
