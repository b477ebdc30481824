"""Structured Streaming jobs: continuous report ingest and observation upserts."""
