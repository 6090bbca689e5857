"""Structured Streaming ingest and monitors."""
