"""Streaming jobs over the telemetry tables."""
