"""Structured Streaming jobs over a landing folder of delivered files."""
