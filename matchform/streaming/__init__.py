"""Structured Streaming jobs: shot ingest, live match table and team form, latest odds."""
