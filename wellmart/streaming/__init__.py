"""Structured Streaming versions of ingestion, merging and monitoring."""
