"""Structured Streaming versions of ingestion and running aggregates."""
