"""Structured Streaming jobs that process incoming purchase and request files."""
