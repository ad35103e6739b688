"""Structured Streaming jobs: file ingest, transform, live figures and alerts."""
