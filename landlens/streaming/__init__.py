"""Structured Streaming jobs over request and listing files."""
