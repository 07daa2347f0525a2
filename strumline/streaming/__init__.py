"""Structured Streaming jobs: folder ingest, scoring, log loading and monitoring."""
