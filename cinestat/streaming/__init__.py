"""Structured Streaming forms of the ingest and the running reports."""
