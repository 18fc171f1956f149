"""Structured Streaming jobs that update results incrementally as images arrive."""
