"""Structured Streaming jobs: decoding, counting, lag features, scoring, lateness metrics and upserts."""
