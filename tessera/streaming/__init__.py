"""Structured Streaming jobs over the click log."""
