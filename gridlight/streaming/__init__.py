"""Structured Streaming jobs: file-by-file ingest and the incremental ETL."""
