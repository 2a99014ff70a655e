"""Structured Streaming jobs for scoring, archiving, deduplication and monitoring."""
