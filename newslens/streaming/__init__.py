"""Structured Streaming jobs over landed batch files."""
