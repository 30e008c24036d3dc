"""Structured Streaming jobs: topic to bronze, stateful counts, upserts."""
