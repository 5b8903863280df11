"""Structured Streaming versions of ingest, scoring and the running reports."""
