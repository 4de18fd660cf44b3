"""Structured Streaming jobs over the result message log and landed files."""
