"""Structured Streaming jobs: payment screening, hourly counts, de-duplication, holder upserts."""
