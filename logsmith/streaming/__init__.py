"""Structured Streaming ingest of log lines."""
