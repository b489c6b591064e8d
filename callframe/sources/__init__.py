"""Readers and writers: Parquet tables, dialer export lines and delimited files."""
