"""Structured Streaming versions of the log consumers, upserts and metrics."""
