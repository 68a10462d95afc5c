"""Structured Streaming jobs: clean ingest, running QA counts, hourly series, daily actuals."""
