"""Structured Streaming jobs over landed RSS polls."""
