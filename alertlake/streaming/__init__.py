"""Structured Streaming jobs over alert and status topics (live or landed)."""
