"""Structured Streaming jobs over landed tables: running order, change rate, feed ingest."""
