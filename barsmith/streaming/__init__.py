"""Structured Streaming jobs over the tick feed, metrics and vendor responses."""
