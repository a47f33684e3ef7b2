"""Structured Streaming versions of the refresh and ingest jobs."""
