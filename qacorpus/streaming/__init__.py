"""Structured Streaming versions of the landing, clean and call-log jobs."""
