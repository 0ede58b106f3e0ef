"""Structured Streaming jobs over landed manifest lines."""
