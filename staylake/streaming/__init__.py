"""Structured Streaming jobs over monthly listing files as they land."""
