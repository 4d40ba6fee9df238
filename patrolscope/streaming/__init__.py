"""Structured Streaming jobs over incident extracts landing in a folder."""
