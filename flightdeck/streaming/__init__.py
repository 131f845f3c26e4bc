"""Structured Streaming jobs over the live flight message stream."""
