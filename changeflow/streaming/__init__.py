"""Structured Streaming jobs: replication, windows, running counts and feeds."""
