"""Anomaly detection, clustering and embedding models, using MLlib where available and NumPy in Spark tasks otherwise."""
