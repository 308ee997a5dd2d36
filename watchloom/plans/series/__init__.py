"""Metric series prepared for detectors and charts."""
