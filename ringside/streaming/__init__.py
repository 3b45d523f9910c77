"""Incremental ingestion of newly landed raw tables with Structured Streaming."""
