"""Structured Streaming jobs: ingest, restart, and running aggregates."""
