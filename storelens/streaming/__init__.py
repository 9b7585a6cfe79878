"""Structured Streaming jobs over landed review payload files."""
