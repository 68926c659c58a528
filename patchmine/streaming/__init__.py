"""Structured Streaming jobs that keep published tables up to date."""
