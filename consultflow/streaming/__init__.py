"""Structured Streaming sources, exactly-once batch tables and streaming jobs."""
