"""Structured Streaming forms of the landing, quarantine and summary jobs."""
