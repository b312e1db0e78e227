"""Structured Streaming jobs over the order message stream and history files."""
