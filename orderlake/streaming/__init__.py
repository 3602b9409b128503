"""Structured Streaming ingest of the landing feeds."""
