"""Streaming jobs: result tables, the traffic monitor, stream scoring and ingest."""
