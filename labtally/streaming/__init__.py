"""Structured Streaming jobs over reservation extracts as they arrive."""
