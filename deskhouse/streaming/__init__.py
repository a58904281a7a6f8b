"""Structured Streaming jobs for bronze ingestion and incremental updates as extracts land."""
