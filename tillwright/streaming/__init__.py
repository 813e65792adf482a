"""Structured Streaming jobs over invoice files as they land."""
