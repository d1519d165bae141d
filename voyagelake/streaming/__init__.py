"""Structured Streaming jobs: file loads, change feeds and incremental refresh."""
