"""Structured Streaming jobs: file-by-file ingest of export files and live KPI tables."""
