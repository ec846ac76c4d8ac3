"""Readers: stored tables, monthly CSV text, JSON records and messages."""
