"""Structured Streaming jobs over arriving review records."""
