"""Operator feedback, detector evaluation and parameter tuning."""
