"""Structured Streaming jobs: file-stream ingest and continuously maintained marts."""
