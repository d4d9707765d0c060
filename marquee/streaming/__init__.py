"""Structured Streaming versions of the ingest, count and upsert jobs."""
