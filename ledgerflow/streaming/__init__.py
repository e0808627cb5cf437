"""Structured Streaming readers, stateful operators and the ingest jobs."""
