"""Structured Streaming jobs that keep ingestion, deduplication and reports current."""
