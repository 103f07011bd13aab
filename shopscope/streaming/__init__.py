"""Structured Streaming jobs: session load, live reports, catalogue, scoring."""
