"""Structured Streaming jobs over usage records and landing folders."""
