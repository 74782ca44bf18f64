"""Structured Streaming jobs that keep published tables current as landed rows arrive."""
