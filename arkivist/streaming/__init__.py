"""Structured Streaming jobs over the conversion feeds."""
