"""Structured Streaming jobs over landing snapshots and files."""
