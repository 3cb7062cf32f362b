"""Structured Streaming ingest of the shop logs."""
