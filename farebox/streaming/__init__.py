"""Structured Streaming jobs over trip messages and arriving trip records."""
