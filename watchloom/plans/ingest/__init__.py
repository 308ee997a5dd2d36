"""Filtering, validation and ingestion of raw files and broker messages."""
