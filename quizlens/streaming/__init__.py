"""Structured Streaming jobs over upload lines as they arrive."""
