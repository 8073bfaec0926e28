"""Structured Streaming jobs: continuously maintained rollups and file ingest."""
