"""Structured Streaming jobs that incrementally update stored tables as rating lines arrive."""
