"""Structured Streaming versions of the ingest, preparation and scoring jobs."""
