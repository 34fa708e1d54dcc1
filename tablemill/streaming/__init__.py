"""Structured Streaming versions of the ingest, upsert and scoring jobs."""
