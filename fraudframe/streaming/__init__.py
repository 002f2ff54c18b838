"""Structured Streaming jobs: ingestion, scoring and running evaluation."""
