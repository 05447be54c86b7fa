"""Structured Streaming jobs: payload ingest and the continuously refreshed quarterly panel."""
