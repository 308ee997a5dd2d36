"""Detection rules, statistical detectors and ensemble voting."""
