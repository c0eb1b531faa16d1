"""Structured Streaming jobs over arriving log deliveries and raw feed lines."""
