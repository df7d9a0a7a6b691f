"""Structured Streaming jobs over landed tweet lines."""
