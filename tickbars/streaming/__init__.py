"""Structured Streaming forms of ingest, bar maintenance, gaps and quality figures."""
