"""Structured Streaming jobs over arriving rating and tag files."""
