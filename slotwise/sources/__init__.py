"""Readers and writers: Parquet tables, headerless CSV, report JSON Lines."""
