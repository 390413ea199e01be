"""Structured Streaming jobs that keep per-subscriber tables current as rows arrive."""
