"""Continuous ingestion of drop lines with Structured Streaming."""
