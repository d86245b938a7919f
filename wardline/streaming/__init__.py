"""Structured Streaming jobs that keep the destination tables current as rows arrive."""
