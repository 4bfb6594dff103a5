"""Structured Streaming jobs over raw loads and landing files."""
