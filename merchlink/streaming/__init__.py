"""Structured Streaming jobs over delivered merchant records."""
