"""Structured Streaming jobs over landed market rows and detail documents."""
