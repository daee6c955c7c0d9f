"""Structured Streaming jobs that keep tags and engagement metrics up to date."""
