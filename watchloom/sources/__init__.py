"""Readers and writers for input tables, raw files, broker messages and job output directories."""
