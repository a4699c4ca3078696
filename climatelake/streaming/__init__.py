"""Structured Streaming jobs: landing, parsing, deduplication and per-school state."""
