"""Structured Streaming versions of the layer jobs and the hourly counts."""
