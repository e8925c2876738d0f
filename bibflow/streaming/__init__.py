"""Structured Streaming refresh over newly landed pages."""
