"""Incident grouping, context enrichment and root cause analysis."""
