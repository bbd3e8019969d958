"""Structured Streaming versions of the landing reports and of the load."""
